"""Bringing data in and reports out with checks in between.

``import_transactions`` loads CSV deliveries of the sales export and sets
malformed lines aside; ``publish_checked_report`` publishes the days of the
daily report that pass its checks and holds the others back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.merge import append_rows, upsert_by_key
from tillroll.plans.daily_report import REPORT_COLUMNS, checked_report
from tillroll.sources.files import read_csv_leniently
from tillroll.sources.tables import RetailSources
from tillroll.sources.workspace import new_run_dir, path_exists, restore_replaced

log = logging.getLogger(__name__)


def import_transactions(spark: SparkSession, csv_path: str, target_path: str, quarantine_path: str) -> dict[str, int]:
    """Load a headed CSV delivery into the table at ``target_path``, each order once.

    A line with a value that does not fit its column, or without an order id,
    goes to the table at ``quarantine_path`` with its original text and the
    delivery's path.  Lines whose order is in the table already, or earlier
    in the delivery, are repeats.  Returns and logs how many lines were
    loaded, repeated and malformed.  Importing a delivery again loads nothing.
    """
    # The delivery is parsed once; everything else reads the parsed copy.
    parsed_path = new_run_dir(spark, "import_transactions") + "/lines"
    read_csv_leniently(spark, csv_path, schemas.TRANSACTIONS, "line").write.parquet(parsed_path)
    lines = spark.read.parquet(parsed_path)
    names = schemas.TRANSACTIONS.names
    wrong = F.col("line").isNotNull() | F.col("order_id").isNull()
    text = F.coalesce("line", F.to_csv(F.struct(*names)))
    malformed = lines.where(wrong).select(F.lit(csv_path).alias("delivery"), text.alias("line"))
    orders = lines.where(~wrong).select(*names).dropDuplicates(["order_id"])
    restore_replaced(spark, target_path)
    if path_exists(spark, target_path):
        orders = orders.join(spark.read.parquet(target_path).select("order_id"), "order_id", "left_anti").select(*names)
    # Stored first, so that the count and the table show the same rows.
    new_path = parsed_path.replace("/lines", "/new")
    orders.write.parquet(new_path)
    orders = spark.read.parquet(new_path)

    total, n_malformed, loaded = lines.count(), malformed.count(), orders.count()
    if loaded or not path_exists(spark, target_path):
        append_rows(orders, target_path)
    if n_malformed:
        append_rows(malformed, quarantine_path)
    report = {"loaded": loaded, "repeated": total - n_malformed - loaded, "malformed": n_malformed}
    log.info("imported %s: %s", csv_path, report)
    return report


def publish_checked_report(
    spark: SparkSession, source_dir: str, target_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Publish the daily report's sound days to ``target_path`` and hold the others back.

    A day whose revenue is missing or negative names its ``failed_check``.  It
    goes to the table at ``quarantine_path`` (by default beside the report
    table), replacing what was held back for it before, and its earlier row in the
    report table stays.  Returns all days; a command-line run then ends with a
    failure if any day was held back.
    """
    s, run = RetailSources(spark, source_dir), new_run_dir(spark, "publish_checked_report")
    target_path = target_path or f"{run}/daily_sales_summary"
    checked_report(s.store_orders, s.order_items, s.products).write.parquet(f"{run}/report")
    report = spark.read.parquet(f"{run}/report")
    held = report.where("failed_check IS NOT NULL")
    upsert_by_key(report.where("failed_check IS NULL").select(*REPORT_COLUMNS), target_path, "report_date")
    upsert_by_key(held, quarantine_path or f"{target_path.rstrip('/')}_held_back", "report_date")
    for row in held.groupBy("failed_check").count().collect():
        log.error("%s failed on %d days, which were held back", row["failed_check"], row["count"])
    return report


PUBLISH_CHECKED_REPORT_SQL = """
WITH lines AS (
    SELECT o.order_id, CAST(o.order_date AS DATE) AS report_date, o.total_amount, p.category
    FROM order_items i JOIN store_orders o USING (order_id) JOIN products p USING (product_id)
    WHERE o.status = 'Completed' AND o.order_date IS NOT NULL
), days AS (
    SELECT report_date, CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_revenue, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders
    FROM lines GROUP BY report_date
), top AS (
    SELECT report_date, category FROM lines WHERE category IS NOT NULL GROUP BY report_date, category
    QUALIFY ROW_NUMBER() OVER (PARTITION BY report_date ORDER BY COUNT(*) DESC, category) = 1)
SELECT report_date, total_revenue, total_orders, category AS top_selling_category,
       CASE WHEN total_revenue IS NULL THEN 'check_no_nulls_total_revenue'
            WHEN total_revenue < 0 THEN 'check_positive_total_revenue' END AS failed_check
FROM days LEFT JOIN top USING (report_date)
"""
