"""Keyed writes to Parquet tables: upsert, update, append, append with new keys.

Spark's file tables have no MERGE, so each operation computes the new table
content as a DataFrame and publishes it with ``replace_table``, which writes
to a staging folder and swaps it in only after the write succeeded.  A
failure therefore leaves the target as it was, and the call raises.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_row_index
from tillroll.sources.files import append_parquet
from tillroll.sources.workspace import path_exists, rename_path, replace_table, restore_replaced

log = logging.getLogger(__name__)


def _batch_stats(batch: DataFrame, key: list[str]):
    """Rows, rows of the most repeated key and rows with a null key - one job."""
    per_key = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    any_null = F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1 else F.col(key[0]).isNull()
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.max("n"), F.lit(0)).alias("most"),
        F.count_if(any_null).alias("null_keys"),
    ).first()


def merged_upsert(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``updates`` plus the rows of ``target`` whose key they lack."""
    kept = target.join(updates.select(*key), key, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def upsert_by_key(updates: DataFrame, target_path: str, key: list[str] | str) -> DataFrame:
    """Insert new keys, overwrite existing keys, keep every other target row.

    The batch is computed once and written beside the target
    (``<target>.__batch-*``); the checks and the merge read that copy, so
    the batch's plan never runs twice and its lineage is cut.  The batch
    must have unique, non-null keys: with two rows for a key there is no
    'last' row in a distributed batch.  An empty batch leaves the target
    untouched.  Running the same batch twice gives the same table.  A new
    target is the batch folder renamed into place.  Returns the batch as
    written.
    """
    key = [key] if isinstance(key, str) else list(key)
    spark = updates.sparkSession
    token = f"{_dt.datetime.now(_dt.timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    batch_path = f"{target_path}.__batch-{token}"
    updates.write.mode("errorifexists").parquet(batch_path)
    batch = spark.read.parquet(batch_path)
    restore_replaced(spark, target_path)
    stats = _batch_stats(batch, key)
    if stats["rows"] == 0:
        log.warning("empty batch: %s left untouched", target_path)
        return batch
    if stats["most"] > 1 or stats["null_keys"] > 0:
        raise ValueError(
            f"batch keys must be unique and non-null: {stats['most']} rows share a key, "
            f"{stats['null_keys']} keys are null"
        )
    if path_exists(spark, target_path):
        content = merged_upsert(spark.read.parquet(target_path), batch, key)
        replace_table(content, target_path)
    else:
        rename_path(spark, batch_path, target_path)
        batch = spark.read.parquet(target_path)
    log.info("upserted %d rows into %s", stats["rows"], target_path)
    return batch


def replace_keys(rows: DataFrame, keys: DataFrame, target_path: str, key: str) -> None:
    """Make ``rows`` all that the table holds for ``keys``: a key without rows loses its old ones.

    Neither frame may depend on files that the swap moves.  A new target
    starts with ``rows``.
    """
    spark = rows.sparkSession
    restore_replaced(spark, target_path)
    if path_exists(spark, target_path):
        target = spark.read.parquet(target_path)
        rows = target.join(keys.select(key), key, "left_anti").unionByName(rows.select(*target.columns))
    replace_table(rows, target_path)


def update_by_key(target: DataFrame, changes: DataFrame, key: list[str] | str, columns: list[str]) -> DataFrame:
    """Set ``columns`` from ``changes`` on target rows whose key matches.

    Never inserts: keys only in ``changes`` are ignored.  A matched change
    writes its value even when that value is null, which a coalesce-based
    update could not do.
    """
    key = [key] if isinstance(key, str) else list(key)
    renamed = changes.select(
        *key, *[F.col(c).alias(f"__new_{c}") for c in columns], F.lit(True).alias("__matched")
    )
    joined = target.join(renamed, key, "left")
    out: list[Column] = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("__matched"), F.col(f"__new_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def append_rows(rows: DataFrame, target_path: str) -> None:
    """Append rows to a table with no de-duplication; a rerun appends again."""
    restore_replaced(rows.sparkSession, target_path)
    append_parquet(rows, target_path)


def assign_new_keys(
    rows: DataFrame,
    current_keys: DataFrame,
    key: str,
    source_key: str | None = None,
) -> DataFrame:
    """Give each row a new dense key ``M+1 .. M+n`` above the current maximum M.

    Numbering is distributed (partition counts plus offsets), never a
    single-task ``row_number``.  With ``source_key`` the old key is kept in
    that column.
    """
    current_max = current_keys.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).first()[0]
    base = rows.withColumnRenamed(key, source_key) if source_key else rows.drop(key)
    return with_row_index(base, key, start=current_max + 1)


def append_with_keys(rows: DataFrame, target_path: str, key: str, source_key: str | None = None) -> DataFrame:
    """Append ``rows`` to the table at ``target_path`` under fresh dense keys.

    Returns the appended rows (with their new keys) as written.
    """
    spark = rows.sparkSession
    restore_replaced(spark, target_path)
    target = spark.read.parquet(target_path)
    keyed = assign_new_keys(rows, target, key, source_key)
    append_parquet(keyed.select(*target.columns), target_path)
    return keyed
