"""Partition control and per-partition row profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_evenly(df: DataFrame, n: int) -> DataFrame:
    """Round-robin the rows over ``n`` partitions, ignoring their values."""
    return df.repartition(n)


#: Rows that one task groups or sorts at a time: small enough for any executor.
TASK_ROWS = 500_000


def spread_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Shuffle by ``keys`` into as many partitions as ``rows`` rows need.

    Grouping by ``keys`` afterwards needs no further shuffle, and the memory of
    a task stays the same however large the table is.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = -(-rows // TASK_ROWS)
    # A small table is left to Spark, which joins partitions that are nearly empty.
    return df.repartition(max(wanted, least), *keys) if wanted > 1 else df.repartition(*keys)


def partition_count(df: DataFrame) -> int:
    """Number of partitions the frame's plan produces."""
    return df.rdd.getNumPartitions()


def partition_row_counts(df: DataFrame) -> DataFrame:
    """Rows per physical partition; empty partitions give no row."""
    return (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .count()
    )


def written_partition_row_counts(written: DataFrame) -> DataFrame:
    """Rows per written part file, keyed by the partition number in its name.

    Spark names each output file ``part-<partition>-...``, so counting rows
    per file of a read-back dataset profiles the partitions as written.
    """
    part = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int")
    return written.select(part.alias("partition_id")).groupBy("partition_id").count()
