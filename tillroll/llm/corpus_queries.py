"""Jobs over a folder of corpus tables: one function per operator, with the settings in use.

Each takes the session and the folder that holds ``documents.parquet``,
``benchmark.parquet`` and ``pages.parquet``, and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, filter_audit, importance_resampling, license_scan, near_duplicates
from tillroll.llm import quality_rules, repeated_passages, secret_scan, source_mix, token_records, warc_archive
from tillroll.sources.workspace import new_run_dir

#: Tokenizer file in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes: each document's doc_id and class_id, the smallest doc_id of its class."""
    return near_duplicates.classify_documents(_documents(spark, sf_dir)).select("doc_id", "class_id")


def _spelled(spans: Column) -> Column:
    """Spans as kind:start:end, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document: counts and a digest of the general kinds, and all spans."""
    found = secret_scan.scan_secrets(_documents(spark, sf_dir))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        F.sha2(_spelled(of(*secret_scan.BASE_KINDS)), 256).alias("base_sha256"),
        _spelled(F.col("secrets")).alias("spans"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document the training mix takes."""
    return source_mix.mix_sources(_documents(spark, sf_dir)).select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document, its probability of being good, and whether it is kept."""
    judged = quality_rules.judge_quality(quality_rules.measure_texts(_documents(spark, sf_dir)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages written to web archives, normalised to one gzip member per record, and read back."""
    run = new_run_dir(spark, "archives")
    pages = warc_archive.mark_revisits(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    files = warc_archive.write_archives(pages, f"{run}/streams")
    index = warc_archive.normalise_archives(files, f"{run}/streams", f"{run}/records")
    return warc_archive.read_archives(spark, f"{run}/records", index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and word spans."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.find_benchmark_passages(_documents(spark, sf_dir), benchmark)


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents encoded and written as binary records, then summed up from the files."""
    folder = new_run_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    index = token_records.write_token_records(_documents(spark, sf_dir), folder, tokenizer, END_ID)
    return token_records.read_token_records(spark, folder, index).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = license_scan.scan_licenses(_documents(spark, sf_dir))
    phrases = F.filter("notices", lambda n: n["phrase"])
    starts = F.transform(phrases, lambda n: n["start"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["cover"])), F.lit(0.0)).alias("score"),
    )


def filter_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five filters removes at every step of every order, per source."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return filter_audit.audit_orders(filter_audit.count_failures(_documents(spark, sf_dir), labels))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes removed from each document because an earlier one holds them, and a digest of the rest."""
    left = repeated_passages.remove_repeats(_documents(spark, sf_dir), new_run_dir(spark, "repeats"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return left.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return importance_resampling.resample(_documents(spark, sf_dir), benchmark, new_run_dir(spark, "resampling"))
