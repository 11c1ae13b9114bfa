"""Streaming reports over arriving export and order files.

* ``start_category_sales_stream``: the category report, kept in Spark's
  state store and republished whole after each batch (one row per
  category, so the published table stays small).
* ``start_transactions_daily_stream``: per-day totals; rows count however
  late they arrive (the state is one row per calendar day).  Changed days
  are upserted into the output table after each batch.
* ``start_daily_sales_summary_stream``: the daily sales report over
  arriving order rows.  Each batch's rows are appended to a received-orders
  table (idempotently, under their batch id); the days the batch touches
  are recomputed from the latest version of every received order and
  upserted into the report table.  Late orders - up to any age - update
  their earlier day, and an order that arrives again replaces its old
  version instead of counting twice.

All three use checkpointed progress; the sinks are idempotent per batch, so
a batch replayed after a failure writes the same result again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.functions.columns import day_of
from tillroll.operators.joins import hot_keys
from tillroll.operators.merge import replace_keys, upsert_by_key
from tillroll.plans.daily_report import completed_lines, daily_report
from tillroll.plans.transactions import category_sales
from tillroll.sources.workspace import path_exists, replace_table

def _start(writer, checkpoint_dir: str, available_now: bool, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_category_sales_stream(
    spark: SparkSession,
    input_dir: str,
    checkpoint_dir: str,
    output_path: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the category report of arriving transactions files current at ``output_path``."""
    rows = (
        spark.readStream.schema(schemas.TRANSACTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, output_path)

    writer = category_sales(rows).writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint_dir, available_now, "category_sales_stream")


def start_transactions_daily_stream(
    spark: SparkSession,
    input_dir: str,
    checkpoint_dir: str,
    output_path: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert per-day transactions totals into ``output_path`` as files arrive.

    Every row counts however late it arrives: the state is one small row per
    calendar day (it grows with the calendar, not with the data), so nothing
    has to be dropped.
    """
    rows = (
        spark.readStream.schema(schemas.TRANSACTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
        .where(F.col("order_date").isNotNull())
    )
    measures = [
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").alias("units"),
        F.sum("price").alias("total_price"),
        F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
    ]
    changed = rows.groupBy(day_of("order_date").alias("report_date")).agg(*measures)

    def publish(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, output_path, "report_date")

    writer = changed.writeStream.outputMode("update").foreachBatch(publish)
    return _start(writer, checkpoint_dir, available_now, "transactions_daily_stream")


def latest_versions(orders: DataFrame) -> DataFrame:
    """The newest row (by updated_at) of every order_id."""
    latest = orders.groupBy("order_id").agg(F.max_by(F.struct(*orders.columns), F.col("updated_at")).alias("o"))
    return latest.select("o.*")


def start_daily_sales_summary_stream(
    spark: SparkSession,
    orders_dir: str,
    items: DataFrame,
    products: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    report_path: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the daily sales report at ``report_path`` from arriving order files.

    ``items`` and ``products`` are read as tables.  ``state_dir`` holds the
    received orders, one folder per batch.
    """
    received_path = f"{state_dir.rstrip('/')}/received_orders"
    # Items and products are tables, not streams: find their best sellers once.
    hot_products = hot_keys(items.select("product_id"), "product_id")
    stream = (
        spark.readStream.schema(schemas.STORE_ORDERS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(orders_dir)
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{received_path}/batch_id={batch_id}")
        received = session.read.parquet(received_path)
        ids = batch.select("order_id").distinct()
        # Days of this batch's orders, and of earlier versions of the same
        # orders (an order whose date changed leaves its old day).
        day = day_of("order_date").alias("report_date")
        touched = received.join(ids, "order_id", "left_semi").where("order_date IS NOT NULL").select(day).distinct()
        # All versions of every order that ever stood on one of these days:
        # the latest may lie on another day by now.
        there = received.withColumn("report_date", day).join(F.broadcast(touched), "report_date", "left_semi")
        versions = received.drop("batch_id").join(there.select("order_id").distinct(), "order_id", "left_semi")
        current = latest_versions(versions).withColumn("report_date", day)
        current = current.join(F.broadcast(touched), "report_date", "left_semi").drop("report_date")
        report = daily_report(completed_lines(current, items, products, hot_products))
        # A touched day without completed orders loses its row.
        replace_keys(report, touched, report_path, "report_date")

    writer = stream.writeStream.outputMode("append").foreachBatch(publish)
    return _start(writer, checkpoint_dir, available_now, "daily_sales_summary_stream")


def read_published(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The published result table with the columns of ``schema``, empty if none was written."""
    empty = spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


#: Columns of the published tables.
CATEGORY_SALES = "category string, total_sales bigint, avg_qty double"
DAILY_TOTALS = "report_date date, rows bigint, units bigint, total_price bigint, revenue bigint"

__all__ = [
    "CATEGORY_SALES",
    "DAILY_TOTALS",
    "latest_versions",
    "read_published",
    "start_category_sales_stream",
    "start_daily_sales_summary_stream",
    "start_transactions_daily_stream",
]
