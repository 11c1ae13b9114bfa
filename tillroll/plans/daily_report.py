"""The daily sales report: revenue, distinct orders and top category per day.

Two versions of the report exist, differing only in their null rules:

* the **upsert** version (``daily_report``): a day whose order amounts are
  all null has revenue 0; a null category never wins the top spot; the
  result is upserted into the report table by day, never deleting days.
* the **model** version (``daily_report_model``): revenue stays null when
  all amounts are null; null competes as a category value of its own; the
  table is rebuilt in full on every run.

Both start from the *completed lines*: one row per order line whose order
has status exactly ``Completed`` and whose product is in the catalog;
repeated lines each count.  Revenue sums the order's ``total_amount`` once
per line, so an order with k lines counts k times - the report's long-
standing definition, kept so figures stay comparable
(``daily_revenue_order_grain`` gives the once-per-order figure).  The top category
is the one with the most lines (not units or money); ties go to the smallest
value in code-point order.

Plan shape: one shuffle join of the lines with completed orders on order_id (the status filter and column pruning
reach the Parquet scan), a skew-safe lookup join to the catalog (a best-selling product
holds a large share of lines), then one GROUPING SETS aggregation that rolls the lines up per (day,
category) and per (day, order) in a single shuffle, and a small per-day
fold of those roll-ups.  The join runs once.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import day_of, is_completed
from tillroll.operators.joins import lookup_join
from tillroll.operators.merge import upsert_by_key
from tillroll.sources.tables import RetailSources
from tillroll.sources.workspace import new_run_dir, replace_table

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["report_date", "total_revenue", "total_orders", "top_selling_category"]


def completed_orders(orders: DataFrame) -> DataFrame:
    """Orders with status exactly 'Completed' (the filter reaches the scan)."""
    return orders.where(is_completed()).select("order_id", "order_date", "total_amount")


def completed_lines(
    orders: DataFrame, items: DataFrame, products: DataFrame, hot_products: list | None = None
) -> DataFrame:
    """Order lines of completed orders whose product exists, one row per line.

    Columns: order_id, product_id, order_date, total_amount and category.
    Repeated lines each count.  The lines are shuffled once, for the join
    with their orders; grouping comes after it.  Null order dates are kept; the reports drop them.  ``hot_products``
    passes best sellers found earlier (``operators.joins.hot_keys`` over
    the items' product_id) when the same lines are joined repeatedly.
    """
    lines = items.select("order_id", "product_id").join(completed_orders(orders), "order_id")
    return lookup_join(
        lines,
        products.select("product_id", "category"),
        "product_id",
        key_source=items.select("product_id"),
        hot=hot_products,
    )


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_date").isNotNull()).withColumn("report_date", day_of("order_date"))


def _day_rollups(lines: DataFrame) -> DataFrame:
    """Completed lines rolled up two ways in one pass (GROUPING SETS).

    * per (day, category): ``lines`` - the line count that ranks categories;
    * per (day, order): ``amount`` - the order's total_amount once per line.

    One Expand feeds one partially aggregated shuffle, so the line join
    below runs once even though the report needs both roll-ups.
    """
    return _dated(lines).groupingSets(
        [["report_date", "category"], ["report_date", "order_id"]], "report_date", "category", "order_id"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_amount").alias("amount"),
    )


# grouping_id of each roll-up: a bit is set for every column left out.
_BY_CATEGORY = 1  # order_id left out
_BY_ORDER = 2  # category left out


def _rank_key(nulls_compete: bool) -> Column:
    """Ordering key of the top-category pick: most lines, then smallest value.

    With ``nulls_compete`` a null category is a value of its own that sorts
    after every string; otherwise null categories are not candidates.
    """
    by_cat = F.col("gid") == _BY_CATEGORY
    if nulls_compete:
        return F.when(by_cat, F.struct(-F.col("lines"), F.col("category").isNull(), F.col("category")))
    return F.when(by_cat & F.col("category").isNotNull(), F.struct(-F.col("lines"), F.col("category")))


def _fold_days(rollups: DataFrame, *tops: tuple[str, bool]) -> DataFrame:
    """Fold the roll-ups into one row per day: revenue, orders and top categories.

    Revenue sums the per-order amounts (nulls skipped, null when all are
    null); orders counts the per-order rows; each top category is picked
    with ``min_by`` over its rank key - no window sort.
    """
    by_order = F.col("gid") == _BY_ORDER
    return rollups.groupBy("report_date").agg(
        F.sum(F.when(by_order, F.col("amount"))).alias("total_revenue"),
        F.count_if(by_order).alias("total_orders"),
        *[F.min_by("category", _rank_key(nulls)).alias(name) for name, nulls in tops],
    )


def _report(lines: DataFrame, nulls_compete: bool) -> DataFrame:
    return _fold_days(_day_rollups(lines), ("top_selling_category", nulls_compete))


def daily_report(lines: DataFrame) -> DataFrame:
    """Upsert-version report from completed lines: zero-filled revenue, non-null top."""
    return _report(lines, nulls_compete=False).select(
        "report_date",
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
        "total_orders",
        "top_selling_category",
    )


def daily_report_model(lines: DataFrame) -> DataFrame:
    """Model-version report: null revenue kept, null category ranked (ties: null last)."""
    return _report(lines, nulls_compete=True).select(
        "report_date",
        F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        "total_orders",
        "top_selling_category",
    )


def checked_report(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """The daily report with revenue left null where all amounts are, and the check each day fails, if any."""
    revenue = F.col("total_revenue")
    failed = F.when(revenue.isNull(), "check_no_nulls_total_revenue").when(revenue < 0, "check_positive_total_revenue")
    report = _report(completed_lines(orders, items, products), nulls_compete=False)
    return report.withColumn("total_revenue", revenue.cast("decimal(28,2)")).select(*REPORT_COLUMNS, failed.alias("failed_check"))


def category_line_counts(lines: DataFrame) -> DataFrame:
    """Completed lines per day and category (null category is a value)."""
    return (
        _dated(lines)
        .groupBy("report_date", "category")
        .agg(F.count(F.lit(1)).alias("items_sold"))
    )


def category_ranking(lines: DataFrame) -> DataFrame:
    """Categories of each day numbered by line count, ties by category, null last."""
    w = Window.partitionBy("report_date").orderBy(
        F.desc("items_sold"), F.asc_nulls_last("category")
    )
    return category_line_counts(lines).withColumn("rank", F.row_number().over(w))


def _sources_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = RetailSources(spark, source_dir)
    return completed_lines(s.store_orders, s.order_items, s.products)


def upsert_daily_report(spark: SparkSession, source_dir: str, target_path: str) -> DataFrame:
    """Compute the upsert-version report and upsert it into ``target_path`` by day.

    New days are inserted, existing days overwritten, other days kept; an
    empty report leaves the target untouched; a failed write leaves it
    unchanged and raises; a rerun gives the same table.  Logs rows extracted
    (observed while the report is written) and report rows produced (by the
    upsert).  Returns the report rows as written.
    """
    obs = Observation("daily_report")
    lines = _sources_lines(spark, source_dir).observe(obs, F.count(F.lit(1)).alias("extracted"))
    report = daily_report(lines)
    batch = upsert_by_key(report, target_path, "report_date")
    # Spark drops the observed step from the plan when a source is empty.
    extracted = 0 if batch.isEmpty() else obs.get["extracted"]
    log.info("extracted %d completed lines", extracted)
    return batch.select(*REPORT_COLUMNS)


def daily_sales_summary_etl(spark: SparkSession, source_dir: str, target_path: str | None = None) -> DataFrame:
    """Daily report of completed orders, upserted into the report table at ``target_path`` by day.

    Without a target the table is a new one in a fresh folder under the
    shared checkpoint folder.  Returns the report rows as written.
    """
    target = target_path or new_run_dir(spark, "daily_sales_summary_etl") + "/daily_sales_summary"
    return upsert_daily_report(spark, source_dir, target)


def build_daily_report_model(spark: SparkSession, source_dir: str, table: str, path: str) -> DataFrame:
    """Rebuild the model-version report as the named table ``table`` at ``path``.

    The table is replaced whole, so days no longer in the source disappear.
    The new files are complete before the old ones go, so a failed build
    leaves the table as it was.
    """
    replace_table(daily_report_model(_sources_lines(spark, source_dir)), path)
    if spark.catalog.tableExists(table):
        stored = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()
        if stored and stored["data_type"].rstrip("/").split(":", 1)[-1].lstrip("/") == path.split(":", 1)[-1].lstrip("/"):
            spark.catalog.refreshTable(table)
            return spark.table(table)
        spark.sql(f"DROP TABLE {table}")
    return spark.catalog.createTable(table, path, "parquet")


def daily_sales_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model-version daily report, rebuilt in full as table daily_sales_model."""
    path = new_run_dir(spark, "daily_sales_model") + "/daily_sales_model"
    return build_daily_report_model(spark, source_dir, "daily_sales_model", path)


def report_rule_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days where the two report versions disagree on revenue or top category.

    Both versions come out of one fold of the same roll-ups, so the lines
    are joined and aggregated once.
    """
    folded = _fold_days(_day_rollups(_sources_lines(spark, source_dir)), ("top_a", False), ("top_b", True))
    both = folded.select(
        "report_date",
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue_a"),
        F.col("total_revenue").cast("decimal(28,2)").alias("revenue_b"),
        "top_a",
        "top_b",
    )
    differs = ~F.col("revenue_a").eqNullSafe(F.col("revenue_b")) | ~F.col("top_a").eqNullSafe(F.col("top_b"))
    return both.where(differs)


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows at each report stage: orders read, completed lines extracted, report days.

    The two line counts come from one aggregation over the joined lines.
    """
    s = RetailSources(spark, source_dir)
    lines = completed_lines(s.store_orders, s.order_items, s.products)
    line_counts = lines.agg(
        F.count(F.lit(1)).alias("extracted"), F.count_distinct(day_of("order_date")).alias("report")
    )
    orders = s.store_orders.agg(
        F.lit(1).alias("i"), F.lit("orders").alias("stage"), F.count(F.lit(1)).alias("rows")
    )
    line_stages = line_counts.select(
        F.inline(
            F.array(
                F.struct(F.lit(2).alias("i"), F.lit("extracted").alias("stage"), F.col("extracted").alias("rows")),
                F.struct(F.lit(3).alias("i"), F.lit("report").alias("stage"), F.col("report").alias("rows")),
            )
        )
    )
    return orders.unionByName(line_stages).orderBy("i").select("stage", "rows")


def daily_revenue_order_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: revenue counting each order once, beside the line-inflated revenue."""
    lines = _dated(_sources_lines(spark, source_dir))
    per_order = lines.groupBy("report_date", "order_id").agg(
        F.first("total_amount").alias("total_amount"), F.count(F.lit(1)).alias("lines")
    )
    return per_order.groupBy("report_date").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0).cast("decimal(28,2)")).alias("order_revenue"),
        F.coalesce(F.sum(F.col("total_amount") * F.col("lines")), F.lit(0)).cast("decimal(28,2)").alias("line_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def daily_category_line_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed order lines per day and category."""
    return category_line_counts(_sources_lines(spark, source_dir))


def daily_category_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's categories ranked by completed line count."""
    return category_ranking(_sources_lines(spark, source_dir)).select(
        "report_date", "category", "items_sold", F.col("rank").cast("int")
    )


def preview_report_rows(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` days of the upsert-version report, numbered by date."""
    report = daily_report(_sources_lines(spark, source_dir))
    first = report.orderBy("report_date").limit(n)
    return first.select(
        F.row_number().over(Window.orderBy("report_date")).cast("int").alias("position"), *REPORT_COLUMNS
    )


def touched_days(orders: DataFrame, since: str) -> DataFrame:
    """Dates of orders whose row changed at or after ``since``, any status."""
    return (
        orders.where((F.col("updated_at") >= F.lit(since).cast("timestamp_ntz")) & F.col("order_date").isNotNull())
        .select(day_of("order_date").alias("report_date"))
        .distinct()
    )


def incremental_daily_report(spark: SparkSession, source_dir: str, since: str) -> DataFrame:
    """Full report rows for the days touched by orders changed since ``since``.

    Only the touched days' orders are joined: the touched-day set drives a
    broadcast semi-join on the order date before the line join.
    """
    s = RetailSources(spark, source_dir)
    # One row per calendar day at most, so the set is bounded by the
    # calendar, not by the data: broadcasting it keeps the orders from being
    # shuffled by date, where one busy day would land in one task.
    days = F.broadcast(touched_days(s.store_orders, since))
    orders = s.store_orders.withColumn("report_date", day_of("order_date")).join(days, "report_date", "left_semi")
    lines = completed_lines(orders.drop("report_date"), s.order_items, s.products)
    return daily_report(lines)


def daily_sales_summary_incremental(
    spark: SparkSession,
    source_dir: str,
    since: str = "2025-12-01 00:00:00",
    target_path: str | None = None,
) -> DataFrame:
    """Recompute the report for days touched since ``since`` and upsert those days."""
    if target_path is None:
        target_path = new_run_dir(spark, "daily_sales_summary_incremental") + "/daily_sales_summary"
    rows = incremental_daily_report(spark, source_dir, since)
    return upsert_by_key(rows, target_path, "report_date")


DAILY_REPORT_SQL = """
WITH lines AS (
    SELECT o.order_id, CAST(o.order_date AS DATE) AS report_date, o.total_amount, p.category
    FROM order_items i
    JOIN store_orders o ON i.order_id = o.order_id
    JOIN products p ON i.product_id = p.product_id
    WHERE o.status = 'Completed' AND o.order_date IS NOT NULL
), daily AS (
    SELECT report_date,
           CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,2)) AS total_revenue,
           CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders
    FROM lines GROUP BY report_date
), cats AS (
    SELECT report_date, category, COUNT(*) AS n
    FROM lines WHERE category IS NOT NULL GROUP BY report_date, category
), top AS (
    SELECT report_date, category FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY report_date ORDER BY n DESC, category ASC) AS rn
        FROM cats) WHERE rn = 1
)
SELECT d.report_date, d.total_revenue, d.total_orders, t.category AS top_selling_category
FROM daily d LEFT JOIN top t USING (report_date)
"""

DAILY_REPORT_MODEL_SQL = """
WITH lines AS (
    SELECT o.order_id, CAST(o.order_date AS DATE) AS report_date, o.total_amount, p.category
    FROM order_items i
    JOIN store_orders o ON i.order_id = o.order_id
    JOIN products p ON i.product_id = p.product_id
    WHERE o.status = 'Completed' AND o.order_date IS NOT NULL
), daily AS (
    SELECT report_date, CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_revenue,
           CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders
    FROM lines GROUP BY report_date
), ranked AS (
    SELECT report_date, category,
           ROW_NUMBER() OVER (PARTITION BY report_date ORDER BY COUNT(*) DESC, category ASC NULLS LAST) AS rn
    FROM lines GROUP BY report_date, category
)
SELECT d.report_date, d.total_revenue, d.total_orders, r.category AS top_selling_category
FROM daily d JOIN ranked r ON d.report_date = r.report_date AND r.rn = 1
"""

REPORT_RULE_DIFFERENCES_SQL = f"""
WITH a AS ({DAILY_REPORT_SQL}), b AS ({DAILY_REPORT_MODEL_SQL})
SELECT a.report_date, a.total_revenue AS revenue_a, b.total_revenue AS revenue_b,
       a.top_selling_category AS top_a, b.top_selling_category AS top_b
FROM a JOIN b USING (report_date)
WHERE a.total_revenue IS DISTINCT FROM b.total_revenue
   OR a.top_selling_category IS DISTINCT FROM b.top_selling_category
"""

COMPLETED_LINES_SQL = """
SELECT o.order_id, o.order_date, o.total_amount, p.category
FROM order_items i
JOIN store_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE o.status = 'Completed'
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'orders' AS stage, CAST(COUNT(*) AS BIGINT) AS rows FROM store_orders
UNION ALL
SELECT 'extracted', CAST(COUNT(*) AS BIGINT) FROM ({COMPLETED_LINES_SQL})
UNION ALL
SELECT 'report', CAST(COUNT(DISTINCT CAST(order_date AS DATE)) AS BIGINT) FROM ({COMPLETED_LINES_SQL})
"""

DAILY_REVENUE_ORDER_GRAIN_SQL = f"""
WITH lines AS (SELECT *, CAST(order_date AS DATE) AS report_date FROM ({COMPLETED_LINES_SQL}) WHERE order_date IS NOT NULL),
per_order AS (
    SELECT report_date, order_id, ANY_VALUE(total_amount) AS total_amount, COUNT(*) AS n
    FROM lines GROUP BY report_date, order_id)
SELECT report_date,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,2)) AS order_revenue,
       CAST(COALESCE(SUM(total_amount * n), 0) AS DECIMAL(28,2)) AS line_revenue,
       CAST(COUNT(*) AS BIGINT) AS total_orders
FROM per_order GROUP BY report_date
"""

DAILY_CATEGORY_LINE_COUNTS_SQL = f"""
SELECT CAST(order_date AS DATE) AS report_date, category, CAST(COUNT(*) AS BIGINT) AS items_sold
FROM ({COMPLETED_LINES_SQL}) WHERE order_date IS NOT NULL
GROUP BY 1, 2
"""

DAILY_CATEGORY_RANKING_SQL = f"""
SELECT report_date, category, items_sold,
       CAST(ROW_NUMBER() OVER (PARTITION BY report_date ORDER BY items_sold DESC, category ASC NULLS LAST) AS INTEGER) AS rank
FROM ({DAILY_CATEGORY_LINE_COUNTS_SQL})
"""

PREVIEW_REPORT_ROWS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY report_date) AS INTEGER) AS position, *
FROM ({DAILY_REPORT_SQL}) ORDER BY report_date LIMIT 20
"""

INCREMENTAL_DAILY_REPORT_SQL = f"""
SELECT r.* FROM ({DAILY_REPORT_SQL}) r
WHERE r.report_date IN (
    SELECT CAST(order_date AS DATE) FROM store_orders
    WHERE updated_at >= TIMESTAMP '2025-12-01 00:00:00' AND order_date IS NOT NULL)
"""


def report_table_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days where the stored report table differs from a fresh recompute of the report.

    ``state`` is ``changed`` (a value differs), ``missing_in_table`` (the
    sources have the day, the table not) or ``not_in_sources`` (the table
    has a day the sources no longer produce).  Use it before an upsert to
    see what the load will change, or after late updates to find stale days.
    """
    s = RetailSources(spark, source_dir)
    fresh = daily_report(completed_lines(s.store_orders, s.order_items, s.products)).select(
        "report_date",
        F.col("total_revenue").alias("fresh_revenue"),
        F.col("total_orders").alias("fresh_orders"),
        F.col("top_selling_category").alias("fresh_top"),
        F.lit(True).alias("in_sources"),
    )
    stored = s.daily_sales_summary.select(
        "report_date",
        F.col("total_revenue").alias("stored_revenue"),
        F.col("total_orders").alias("stored_orders"),
        F.col("top_selling_category").alias("stored_top"),
        F.lit(True).alias("in_table"),
    )
    joined = stored.join(fresh, "report_date", "full_outer")
    state = (
        F.when(F.col("in_table").isNull(), F.lit("missing_in_table"))
        .when(F.col("in_sources").isNull(), F.lit("not_in_sources"))
        .otherwise(F.lit("changed"))
    )
    differs = (
        F.col("in_table").isNull()
        | F.col("in_sources").isNull()
        | ~F.col("stored_revenue").eqNullSafe(F.col("fresh_revenue"))
        | ~F.col("stored_orders").eqNullSafe(F.col("fresh_orders"))
        | ~F.col("stored_top").eqNullSafe(F.col("fresh_top"))
    )
    return joined.where(differs).select(
        "report_date", "stored_revenue", "fresh_revenue", "stored_orders", "fresh_orders", "stored_top", "fresh_top",
        state.alias("state"),
    )


REPORT_TABLE_DRIFT_SQL = f"""
WITH f AS ({DAILY_REPORT_SQL})
SELECT COALESCE(t.report_date, f.report_date) AS report_date,
       t.total_revenue AS stored_revenue, f.total_revenue AS fresh_revenue,
       t.total_orders AS stored_orders, f.total_orders AS fresh_orders,
       t.top_selling_category AS stored_top, f.top_selling_category AS fresh_top,
       CASE WHEN t.report_date IS NULL THEN 'missing_in_table'
            WHEN f.report_date IS NULL THEN 'not_in_sources' ELSE 'changed' END AS state
FROM daily_sales_summary t FULL OUTER JOIN f ON t.report_date = f.report_date
WHERE t.report_date IS NULL OR f.report_date IS NULL
   OR t.total_revenue IS DISTINCT FROM f.total_revenue
   OR t.total_orders IS DISTINCT FROM f.total_orders
   OR t.top_selling_category IS DISTINCT FROM f.top_selling_category
"""
