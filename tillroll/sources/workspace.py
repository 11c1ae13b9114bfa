"""The shared folder jobs write to, and atomic replacement of a table.

Written tables go under the folder the cluster names in
``spark.checkpoint.dir``: every executor can reach it, which a machine-local
temporary folder on a cluster does not guarantee.  Each job run takes a fresh
sub-folder, so runs never collide and nothing needs to be cleared first.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, using the configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for the tables one run of ``job`` writes."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tillroll/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or folder (one metadata operation on HDFS and local disks)."""
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not rename {src} to {dst}")


def restore_replaced(spark: SparkSession, path: str) -> None:
    """Put back the newest replaced version of a table that a stopped swap left without one."""
    fs, hpath = _fs(spark, path)
    folder = hpath.getParent()
    if fs.exists(hpath) or not fs.exists(folder):
        return
    aside = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith(f"{hpath.getName()}.__replaced-")]
    if aside:
        newest = max(aside, key=lambda p: p.getName())
        rename_path(spark, newest.toString(), path)
        log.warning("restored %s from %s, which a stopped run had set aside", path, newest.getName())


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str | None:
    """Replace the Parquet table at ``path`` with ``df`` as one unit.

    The new content is written completely to a sibling staging folder first;
    only then is the old folder renamed aside and the staging folder renamed
    in.  A failure while writing leaves the old table untouched and raises.
    Because the write goes elsewhere, ``df`` may itself read ``path`` (an
    upsert does), which a plain overwrite of ``path`` forbids.

    The replaced version is kept beside the table (``<path>.__replaced-*``)
    for rollback; the returned string names it, or None for a new table.  A
    run that stops between the two renames leaves no table; the next write
    first puts the set-aside version back (``restore_replaced``).
    Limits: one writer at a time, and the two renames are not atomic on
    object stores.
    """
    spark = df.sparkSession
    restore_replaced(spark, path)
    token = f"{_dt.datetime.now(_dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    staging = f"{path}.__staging-{token}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    if not path_exists(spark, path):
        rename_path(spark, staging, path)
        return None
    aside = f"{path}.__replaced-{token}"
    rename_path(spark, path, aside)
    try:
        rename_path(spark, staging, path)
    except Exception:
        rename_path(spark, aside, path)
        raise
    log.info("replaced table %s (previous version kept at %s)", path, aside)
    return aside


def replace_tables(tables: dict[str, DataFrame]) -> None:
    """Replace several Parquet tables, named by their paths; if one fails, all are put back as they were."""
    done: dict[str, tuple[SparkSession, str | None]] = {}
    try:
        for path, df in tables.items():
            done[path] = df.sparkSession, replace_table(df, path)
    except Exception:
        for path, (spark, aside) in done.items():
            rename_path(spark, path, f"{path}.__withdrawn-{uuid.uuid4().hex[:8]}")
            if aside:
                rename_path(spark, aside, path)
        raise
