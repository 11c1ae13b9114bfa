"""Structured Streaming versions of the reports.

Each job reads new Parquet files from a landing folder as they arrive,
keeps its progress in a checkpoint folder (so a restart neither loses nor
double-counts rows) and publishes its result table after every micro-batch.
"""
