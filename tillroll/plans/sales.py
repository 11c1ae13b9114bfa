"""Sales reports over completed orders and their lines.

A completed order has status exactly ``Completed``.  Completed lines are the
order_items rows of completed orders; repeated rows each count.

Scale notes: every job aggregates before it joins a dimension.  Lines are
first summed per (day, product) or per product - a partially aggregated
shuffle in which a best-selling product collapses to one row per map task -
and only those sums meet the catalog, so no join key is hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import day_of, is_completed, month_of, sum_or_zero
from tillroll.operators.joins import lookup_join
from tillroll.operators.partitioning import spread_by
from tillroll.sources.tables import RetailSources
from tillroll.sources.workspace import new_run_dir, replace_table


def completed(orders: DataFrame) -> DataFrame:
    return orders.where(is_completed())


def completed_item_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Completed lines per (order, product) with the order's date (catalog not checked).

    Columns: order_id, product_id, order_date, lines (line count), units
    (sum of quantity) and revenue (sum of price_at_purchase); the sums skip
    nulls and are null when all are null.  The lines are shuffled once, by
    order, which serves both the join and the sums.
    """
    lines = items.select("order_id", "product_id", "quantity", "price_at_purchase").join(
        completed(orders).select("order_id", "order_date"), "order_id"
    )
    return lines.groupBy("order_id", "product_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("price_at_purchase").alias("revenue"),
    )


def _revenue(col: str = "total_amount"):
    return sum_or_zero(col).cast("decimal(28,2)")


def monthly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of completed orders: orders, revenue (each order once), buyers, mean value."""
    orders = completed(RetailSources(spark, source_dir).store_orders).where(F.col("order_date").isNotNull())
    return orders.groupBy(month_of("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        _revenue().alias("revenue"),
        F.count_distinct("user_id").alias("buyers"),
        F.avg("total_amount").cast("decimal(22,6)").alias("avg_order_value"),
    )


def daily_units_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, lines and line revenue per day and category, catalog products only."""
    s = RetailSources(spark, source_dir)
    per_product = (
        completed_item_lines(s.store_orders, s.order_items)
        .where(F.col("order_date").isNotNull())
        .groupBy(day_of("order_date").alias("report_date"), "product_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("line_revenue"),
        )
    )
    return (
        per_product.join(s.products.select("product_id", "category"), "product_id")
        .groupBy("report_date", "category")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("line_revenue").cast("decimal(28,2)").alias("line_revenue"),
        )
    )


def product_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product id with completed lines: lines, units, revenue, distinct orders."""
    # One row per (order, product) comes in, so counting rows counts orders.
    return completed_item_lines(orders, items).groupBy("product_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def product_sales_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: completed lines, units, revenue and orders, with catalog name and category."""
    s = RetailSources(spark, source_dir)
    return product_totals(s.store_orders, s.order_items).join(
        s.products.select("product_id", "product_name", "category"), "product_id", "left"
    ).select("product_id", "product_name", "category", "lines", "units", "revenue", "orders")


def top_products_by_revenue(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the most completed line revenue (ties by product id)."""
    s = RetailSources(spark, source_dir)
    totals = product_totals(s.store_orders, s.order_items).where(F.col("revenue").isNotNull())
    top = totals.orderBy(F.desc("revenue"), F.asc("product_id")).limit(n)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("product_id"))).cast("int").alias("rank"),
        "product_id",
        "revenue",
        "lines",
    )
    return ranked.join(s.products.select("product_id", "product_name"), "product_id", "left").select(
        "rank", "product_id", "product_name", "revenue", "lines"
    )


def category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of completed line revenue over the whole period."""
    s = RetailSources(spark, source_dir)
    per_product = completed_item_lines(s.store_orders, s.order_items).groupBy("product_id").agg(
        F.sum("revenue").alias("revenue")
    )
    per_category = (
        per_product.join(s.products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(_revenue("revenue").alias("revenue"))
    )
    # The window spans the per-category rows only - one row per category.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_category.select(
        "category",
        "revenue",
        F.when(total == 0, F.lit(None)).otherwise(F.col("revenue").cast("double") / total.cast("double")).alias("share"),
    )


def average_order_value_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: completed orders, their revenue once per order, and the mean order value."""
    orders = completed(RetailSources(spark, source_dir).store_orders).where(F.col("order_date").isNotNull())
    return orders.groupBy(day_of("order_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        _revenue().alias("revenue"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order_value"),
    )


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many completed orders have 0, 1, 2, ... lines."""
    s = RetailSources(spark, source_dir)
    sizes = s.order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        completed(s.store_orders)
        .select("order_id")
        .join(sizes, "order_id", "left")
        .groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("line_count"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def daily_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per day and raw status value."""
    orders = RetailSources(spark, source_dir).store_orders.where(F.col("order_date").isNotNull())
    return orders.groupBy(day_of("order_date").alias("report_date"), "status").agg(F.count(F.lit(1)).alias("orders"))


def hourly_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders and their revenue by hour of day."""
    orders = completed(RetailSources(spark, source_dir).store_orders).where(F.col("order_date").isNotNull())
    return orders.groupBy(F.hour("order_date").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue")
    )


_COMPLETED_ORDERS_SQL = "SELECT * FROM store_orders WHERE status = 'Completed'"

MONTHLY_SALES_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers,
       CAST(AVG(total_amount) AS DECIMAL(22,6)) AS avg_order_value
FROM ({_COMPLETED_ORDERS_SQL}) WHERE order_date IS NOT NULL GROUP BY 1
"""

DAILY_UNITS_BY_CATEGORY_SQL = """
SELECT CAST(o.order_date AS DATE) AS report_date, p.category, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(i.quantity) AS BIGINT) AS units, CAST(SUM(i.price_at_purchase) AS DECIMAL(28,2)) AS line_revenue
FROM order_items i JOIN store_orders o USING (order_id) JOIN products p USING (product_id)
WHERE o.status = 'Completed' AND o.order_date IS NOT NULL
GROUP BY 1, 2
"""

_PRODUCT_TOTALS_SQL = """
SELECT i.product_id, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(i.quantity) AS BIGINT) AS units,
       CAST(SUM(i.price_at_purchase) AS DECIMAL(28,2)) AS revenue, CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS orders
FROM order_items i JOIN store_orders o USING (order_id)
WHERE o.status = 'Completed' GROUP BY i.product_id
"""

PRODUCT_SALES_STATS_SQL = f"""
SELECT t.product_id, p.product_name, p.category, t.lines, t.units, t.revenue, t.orders
FROM ({_PRODUCT_TOTALS_SQL}) t LEFT JOIN products p USING (product_id)
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY t.revenue DESC, t.product_id) AS INTEGER) AS rank,
       t.product_id, p.product_name, t.revenue, t.lines
FROM ({_PRODUCT_TOTALS_SQL}) t LEFT JOIN products p USING (product_id)
WHERE t.revenue IS NOT NULL
ORDER BY rank LIMIT 10
"""

CATEGORY_REVENUE_SHARE_SQL = """
WITH c AS (
    SELECT p.category, CAST(COALESCE(SUM(i.price_at_purchase), 0) AS DECIMAL(28,2)) AS revenue
    FROM order_items i JOIN store_orders o USING (order_id) JOIN products p USING (product_id)
    WHERE o.status = 'Completed' GROUP BY p.category)
SELECT category, revenue,
       CASE WHEN SUM(revenue) OVER () = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share
FROM c
"""

AVERAGE_ORDER_VALUE_DAILY_SQL = f"""
SELECT CAST(order_date AS DATE) AS report_date, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,2)) AS revenue,
       AVG(CAST(total_amount AS DOUBLE)) AS avg_order_value
FROM ({_COMPLETED_ORDERS_SQL}) WHERE order_date IS NOT NULL GROUP BY 1
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH n AS (SELECT order_id, COUNT(*) AS n FROM order_items GROUP BY order_id)
SELECT CAST(COALESCE(n.n, 0) AS BIGINT) AS line_count, CAST(COUNT(*) AS BIGINT) AS orders
FROM ({_COMPLETED_ORDERS_SQL}) o LEFT JOIN n USING (order_id) GROUP BY 1
"""

DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(order_date AS DATE) AS report_date, status, CAST(COUNT(*) AS BIGINT) AS orders
FROM store_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

HOURLY_ORDER_VOLUME_SQL = f"""
SELECT CAST(hour(order_date) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM ({_COMPLETED_ORDERS_SQL}) WHERE order_date IS NOT NULL GROUP BY 1
"""


def week_of(ts: str):
    """Monday of the ISO week holding the timestamp's date."""
    day = day_of(ts)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def weekly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ISO week (Monday start) of completed orders: orders, revenue once per order, buyers, mean value."""
    orders = completed(RetailSources(spark, source_dir).store_orders).where(F.col("order_date").isNotNull())
    return orders.groupBy(week_of("order_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        _revenue().alias("revenue"),
        F.count_distinct("user_id").alias("buyers"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order_value"),
    )


WEEKLY_SALES_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers, AVG(CAST(total_amount AS DOUBLE)) AS avg_order_value
FROM ({_COMPLETED_ORDERS_SQL}) WHERE order_date IS NOT NULL GROUP BY 1
"""


def category_daily_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and category: completed lines and line revenue, and their shares of the day.

    Catalog products only; category as stored (null is its own value).
    line_share = lines / the day's lines; revenue_share = line revenue / the
    day's line revenue, null when that is 0 or null.  The day totals come
    from a window over each day's category rows - a handful per day.
    """
    per_category = daily_units_by_category(spark, source_dir).select(
        "report_date", "category", "lines", F.coalesce(F.col("line_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue")
    )
    day = Window.partitionBy("report_date")
    day_revenue = F.sum("revenue").over(day)
    return per_category.select(
        "report_date",
        "category",
        "lines",
        "revenue",
        (F.col("lines") / F.sum("lines").over(day)).alias("line_share"),
        F.when(day_revenue == 0, F.lit(None))
        .otherwise(F.col("revenue").cast("double") / day_revenue.cast("double"))
        .alias("revenue_share"),
    )


CATEGORY_DAILY_SHARE_SQL = f"""
WITH c AS (
    SELECT report_date, category, lines, CAST(COALESCE(line_revenue, 0) AS DECIMAL(28,2)) AS revenue
    FROM ({DAILY_UNITS_BY_CATEGORY_SQL}))
SELECT report_date, category, lines, revenue,
       CAST(lines AS DOUBLE) / SUM(lines) OVER (PARTITION BY report_date) AS line_share,
       CASE WHEN SUM(revenue) OVER (PARTITION BY report_date) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY report_date) AS DOUBLE) END AS revenue_share
FROM c
"""


_SOLD = ["month", "category", "product_id"]
# The levels of the dashboard: what their totals are grouped by, besides the month.
_LEVELS = {"all": [], "category": ["category"], "product": ["category", "product_id"]}


def _first_seen(sold: DataFrame, member: str, rows: int) -> DataFrame:
    """Per month, category and product, how many ``member`` values each level counts there.

    A member that occurs in several places of a level counts at the first of
    them only, so these numbers add up to distinct counts: ``<member>_<level>``
    for the whole period and ``<member>_<level>_month`` within each month.
    """
    seen = spread_by(sold.where(F.col(member).isNotNull()).select(member, *_SOLD), rows, member)
    by_month = Window.partitionBy(member).orderBy("month", "category", "product_id")
    by_level = Window.partitionBy(member).orderBy("category", "product_id", "month")

    def first(columns: list[str], order) -> Column:
        here, before = F.struct(F.lit(1), *columns), F.lag(F.struct(F.lit(1), *columns)).over(order)
        return (~here.eqNullSafe(before)).cast("int")

    seen = seen.withColumns({f"{member}_{level}_month": first(["month", *columns], by_month) for level, columns in _LEVELS.items()})
    seen = seen.withColumns({f"{member}_{level}": first(columns, by_level) for level, columns in _LEVELS.items()})
    return seen.groupBy(*_SOLD).agg(*(F.sum(c).alias(c) for c in seen.columns if c.startswith(f"{member}_")))


def sales_dashboard_totals(spark: SparkSession, source_dir: str, target_path: str | None = None) -> DataFrame:
    """Totals of completed sales for the shop, each category and each product, per month and for the whole period.

    Sales are added up per month and product before they are repeated for every
    level.  All levels go to one table, which replaces the earlier one.
    """
    s, run = RetailSources(spark, source_dir), new_run_dir(spark, "sales_dashboard_totals")
    orders = s.store_orders.where(is_completed() & F.col("order_date").isNotNull())
    orders = orders.select("order_id", "user_id", month_of("order_date").alias("month"))
    rows = s.order_items.count()
    lines = lookup_join(
        spread_by(s.order_items, rows, "order_id").join(orders, "order_id"), s.products.select("product_id", "category"), "product_id",
        key_source=s.order_items.select("product_id"),
    )
    lines.select(*_SOLD, "order_id", "user_id", "quantity", "price_at_purchase").write.parquet(f"{run}/lines")
    sold = spark.read.parquet(f"{run}/lines")
    sums = sold.groupBy(*_SOLD).agg(F.sum("quantity").alias("units"), F.sum("price_at_purchase").alias("revenue"))
    # One account can hold a large share of all orders, but buys a product in a month only once here.
    buyers = spread_by(sold.select("user_id", *_SOLD), rows, "user_id", *_SOLD).distinct()
    parts = [sums, _first_seen(sold, "order_id", rows), _first_seen(buyers, "user_id", rows)]
    monthly = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def members(member: str) -> Column:
        counts = [
            F.when((F.col("whole") == whole) & (F.col("level") == level), F.col(f"{member}_{level}{suffix}"))
            for level in _LEVELS for whole, suffix in ((0, "_month"), (1, ""))
        ]
        return F.coalesce(*counts, F.lit(0))

    sets = [[*month, *columns] for columns in _LEVELS.values() for month in (["month"], [])]
    level = F.when(F.grouping("category") == 1, "all").when(F.grouping("product_id") == 1, "category").otherwise("product")
    added = [c for c in monthly.columns if c not in _SOLD]
    totals = monthly.groupingSets(sets, *_SOLD).agg(
        level.alias("level"), F.grouping("month").alias("whole"), *(F.sum(c).alias(c) for c in added)
    )
    totals = totals.select(
        "level",
        *_SOLD,
        F.coalesce("units", F.lit(0)).alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        members("order_id").alias("orders"),
        members("user_id").alias("buyers"),
    )
    target_path = target_path or f"{run}/sales_dashboard_totals"
    replace_table(totals, target_path)
    return spark.read.parquet(target_path)


SALES_DASHBOARD_TOTALS_SQL = """
WITH l AS (
    SELECT date_trunc('month', order_date)::DATE AS month, category, i.*, user_id
    FROM order_items i JOIN store_orders o USING (order_id) JOIN products p ON p.product_id = i.product_id
    WHERE status = 'Completed' AND order_date IS NOT NULL)
SELECT CASE WHEN GROUPING(category) = 1 THEN 'all' WHEN GROUPING(product_id) = 1 THEN 'category' ELSE 'product' END AS level,
       month, category, product_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(price_at_purchase), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers
FROM l GROUP BY GROUPING SETS ((month), (month, category), (month, category, product_id), (), (category), (category, product_id))
HAVING COUNT(*) > 0
"""


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's change in revenue, split into more or fewer units, other prices, and products that came and went.

    A month is compared with the calendar month before; months without it give
    no row.  Sales are added up per product and month before anything else.
    """
    s = RetailSources(spark, source_dir)
    orders = s.store_orders.where(is_completed() & F.col("order_date").isNotNull())
    sold = s.order_items.where("quantity IS NOT NULL AND price_at_purchase IS NOT NULL").join(
        orders.select("order_id", month_of("order_date").alias("month")), "order_id"
    )
    monthly = sold.groupBy("month", "product_id").agg(F.sum("quantity").alias("u"), F.sum("price_at_purchase").alias("r"))
    sides = F.array(
        F.struct(F.col("month").alias("month"), F.col("u").alias("u1"), F.col("r").alias("r1"), F.lit(None).cast("bigint").alias("u0"), F.lit(None).cast("decimal(28,2)").alias("r0")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(None).cast("bigint").alias("u1"), F.lit(None).cast("decimal(28,2)").alias("r1"), F.col("u").alias("u0"), F.col("r").alias("r0")),
    )
    compared = monthly.select("product_id", F.inline(sides)).groupBy("month", "product_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("u1", "r1", "u0", "r0")), F.count("u1").alias("now"), F.count("u0").alias("before")
    )
    both = (F.col("u0") > 0) & (F.col("u1") > 0)
    before, now = F.col("r0").cast("double"), F.col("r1").cast("double")
    same_price = before * F.col("u1") / F.col("u0")
    change = F.col("r1") - F.col("r0")
    zero = F.lit(0).cast("decimal(28,2)")
    return (
        compared.groupBy("month")
        .agg(
            F.sum(change).cast("decimal(28,2)").alias("change"),
            F.coalesce(F.sum(F.when(both, same_price - before)), F.lit(0.0)).alias("volume_effect"),
            F.coalesce(F.sum(F.when(both, now - same_price)), F.lit(0.0)).alias("price_effect"),
            F.coalesce(F.sum(F.when(~both, change)), zero).cast("decimal(28,2)").alias("range_effect"),
            F.sum("now").alias("now"),
            F.sum("before").alias("before"),
        )
        .where("now > 0 AND before > 0")
        .drop("now", "before")
    )


REVENUE_CHANGE_DRIVERS_SQL = """
WITH m AS (
    SELECT date_trunc('month', order_date)::DATE AS month, product_id, SUM(quantity) AS u, SUM(price_at_purchase) AS r
    FROM order_items JOIN store_orders USING (order_id)
    WHERE status = 'Completed' AND order_date IS NOT NULL AND quantity IS NOT NULL AND price_at_purchase IS NOT NULL GROUP BY 1, 2
), p AS (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, product_id, u, r FROM m
), c AS (
    SELECT month, COALESCE(m.u, 0) AS u1, COALESCE(m.r, 0) AS r1, COALESCE(p.u, 0) AS u0, COALESCE(p.r, 0) AS r0
    FROM m FULL JOIN p USING (month, product_id)
    WHERE month IN (SELECT month FROM m) AND month IN (SELECT month FROM p))
SELECT month, CAST(SUM(r1 - r0) AS DECIMAL(28,2)) AS change,
       ROUND(COALESCE(SUM(r0::DOUBLE * u1 / u0 - r0) FILTER (u0 > 0 AND u1 > 0), 0)) AS volume_effect,
       ROUND(COALESCE(SUM(r1 - r0::DOUBLE * u1 / u0) FILTER (u0 > 0 AND u1 > 0), 0)) AS price_effect,
       CAST(COALESCE(SUM(r1 - r0) FILTER (NOT (u0 > 0 AND u1 > 0)), 0) AS DECIMAL(28,2)) AS range_effect
FROM c GROUP BY month
"""
