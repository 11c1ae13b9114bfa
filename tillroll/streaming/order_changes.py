"""The daily sales report, kept right while orders change after they arrive.

The report is made of sums, so a change of an order is the difference between
what its new version adds and what its earlier one added.  The newest version
of each order in a batch is stored under the batch's number; a batch looks up
the earlier versions of its own orders there, and their lines.

The differences of each batch are stored per day and category, also under the
batch's number.  A batch that is repeated after a stop writes the same versions
and differences again instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.functions.columns import is_completed
from tillroll.operators.joins import hot_keys, lookup_join
from tillroll.operators.merge import replace_keys
from tillroll.plans.daily_report import REPORT_COLUMNS
from tillroll.plans.order_changes import not_removed


def order_versions(changes: DataFrame) -> DataFrame:
    """What each change makes of its order: order_id, change_id, day and cents; day is null if the order does not count."""
    counts = not_removed() & is_completed()
    return changes.where("change_id IS NOT NULL AND order_id IS NOT NULL").select(
        "order_id",
        "change_id",
        F.when(counts, F.unix_date(F.to_date("order_date"))).alias("day"),
        F.coalesce(F.col("total_amount") * 100, F.lit(0)).cast("bigint").alias("cents"),
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """The version with the largest change_id of every order, in whatever order versions arrive."""
    newest = (F.max_by(c, "change_id").alias(c) for c in ("day", "cents"))
    return versions.groupBy("order_id").agg(F.max("change_id").alias("change_id"), *newest)


def order_differences(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """(order_id, sign, day, cents) by which ``arrived`` alters the completed orders.

    ``arrived`` has one version per order, ``earlier`` all those stored before.
    sign is 1 for what an order adds to the report and -1 for what it no longer
    adds.  Copies and late versions alter nothing.
    """
    known = newest_versions(earlier.join(arrived.select("order_id"), "order_id", "left_semi"))
    before = known.select("order_id", *(F.col(c).alias(f"{c}_before") for c in ("change_id", "day", "cents")))
    newer = F.col("change_id_before").isNull() | (F.col("change_id") > F.col("change_id_before"))
    same = F.col("day").eqNullSafe(F.col("day_before")) & F.col("cents").eqNullSafe(F.col("cents_before"))
    sides = F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("day_before").alias("day"), F.col("cents_before").alias("cents")),
        F.struct(F.lit(1).alias("sign"), "day", "cents"),
    )
    return arrived.join(before, "order_id", "left").where(newer & ~same).select("order_id", F.inline(sides)).where("day IS NOT NULL")


def report_differences(orders: DataFrame, items: DataFrame, products: DataFrame, best_sellers: list | None = None) -> DataFrame:
    """Per day and category, the lines, orders and revenue that ``orders`` (:func:`order_differences`) add or take away.

    ``best_sellers`` is what ``hot_keys`` found in the lines, if that is known.
    """
    changed = orders.select("order_id").distinct()
    sold = items.select("order_id", "product_id").join(changed, "order_id", "left_semi")
    known = lookup_join(sold, products.select("product_id", "category"), "product_id", hot=best_sellers)
    lines = known.groupBy("order_id", "category").agg(F.count("*").alias("lines"))
    # An order counts once, however many categories it has.
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    lines = lines.withColumn("orders", first.cast("int"))
    amount = (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    return (
        orders.join(lines, "order_id")
        .groupBy(F.date_from_unix_date("day").alias("report_date"), "category")
        .agg(
            F.sum(F.col("sign") * F.col("lines")).alias("lines"),
            F.sum(F.col("sign") * F.col("orders")).alias("orders"),
            F.sum(F.col("sign") * F.col("lines") * amount).cast("decimal(28,2)").alias("revenue"),
        )
    )


def report_from_differences(differences: DataFrame) -> DataFrame:
    """The daily report that stored differences add up to; days without orders have no row."""
    totals = differences.groupBy("report_date", "category").agg(*(F.sum(c).alias(c) for c in ("lines", "orders", "revenue")))
    competes = F.col("category").isNotNull() & (F.col("lines") > 0)
    return (
        totals.groupBy("report_date")
        .agg(
            F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
            F.sum("orders").alias("total_orders"),
            F.min(F.when(competes, F.struct(-F.col("lines"), "category")))["category"].alias("top_selling_category"),
        )
        .where("total_orders > 0")
        .select(*REPORT_COLUMNS)
    )


def start_order_change_stream(
    spark: SparkSession,
    changes_dir: str,
    items: DataFrame,
    products: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    report_path: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the daily sales report at ``report_path`` from arriving files of the change feed.

    ``items`` and ``products`` are tables that do not change meanwhile.
    ``state_dir`` holds, for each batch, a small row per order that it changed
    and one per day and category that it touched.  Changes count however late
    they arrive, and a day that loses its last completed order loses its row.
    """
    stream = spark.readStream.schema(schemas.ORDER_CHANGES).option("maxFilesPerTrigger", files_per_batch).parquet(changes_dir)
    stored, versions = (f"{state_dir.rstrip('/')}/{name}" for name in ("differences", "versions"))
    best_sellers = hot_keys(items.select("product_id"), "product_id")

    def publish(batch: DataFrame, batch_id: int) -> None:
        session, orders_path = batch.sparkSession, f"{state_dir.rstrip('/')}/orders/batch_id={batch_id}"
        newest_versions(batch).write.mode("overwrite").parquet(f"{versions}/batch_id={batch_id}")
        received = session.read.parquet(versions)
        arrived, earlier = (received.where(F.col("batch_id") == batch_id), received.where(F.col("batch_id") < batch_id))
        # Written first, as the lines are looked up for them and then joined to them.
        order_differences(arrived.drop("batch_id"), earlier).write.mode("overwrite").parquet(orders_path)
        orders = session.read.parquet(orders_path)
        here = f"{stored}/batch_id={batch_id}"
        report_differences(orders, items, products, best_sellers).write.mode("overwrite").parquet(here)
        touched = session.read.parquet(here).select("report_date").distinct()
        if not touched.isEmpty():
            on_these_days = session.read.parquet(stored).join(touched, "report_date", "left_semi")
            replace_keys(report_from_differences(on_these_days), touched, report_path, "report_date")

    writer = order_versions(stream).writeStream.outputMode("append").foreachBatch(publish)
    writer = writer.option("checkpointLocation", checkpoint_dir).queryName("order_change_stream")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
