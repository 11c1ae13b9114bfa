"""Daily completed-order revenue as a time series: running total, 7-day window, day over day.

Daily revenue is the sum of ``total_amount`` of completed orders per date
of ``order_date`` (each order once, nulls as 0); days without completed
orders count 0 but produce no row.

None of these uses a window over all days (which would run in one task):
the trailing window and the previous day are equi-joins on shifted dates,
and the running total is a distributed prefix sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import day_of, is_completed
from tillroll.operators.ordering import running_sum
from tillroll.sources.tables import RetailSources


def daily_completed_revenue(orders: DataFrame) -> DataFrame:
    """One row per day with completed orders: report_date, revenue."""
    return (
        orders.where(is_completed() & F.col("order_date").isNotNull())
        .groupBy(day_of("order_date").alias("report_date"))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    )


def daily_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative completed-order revenue through each day with completed orders."""
    daily = daily_completed_revenue(RetailSources(spark, source_dir).store_orders)
    out = running_sum(daily, "revenue", "running_revenue", order=[F.col("report_date").asc()])
    return out.select("report_date", "revenue", F.col("running_revenue").cast("decimal(38,2)").alias("running_revenue"))


def revenue_7day_moving_average(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day revenue sum and its daily average, per day with orders.

    Each day's revenue is sent to itself and the next ``days - 1`` dates,
    then summed per target date: days without orders simply contribute
    nothing, which is the same as counting 0.
    """
    daily = daily_completed_revenue(RetailSources(spark, source_dir).store_orders)
    spread = daily.select(
        F.posexplode(F.sequence(F.col("report_date"), F.date_add(F.col("report_date"), days - 1))).alias("later", "day"),
        "revenue",
    )
    window_sums = spread.groupBy(F.col("day").alias("report_date")).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue_7d"), F.min("later").alias("nearest")
    )
    # Only days with orders of their own report.
    return window_sums.where("nearest = 0").select(
        "report_date", "revenue_7d", (F.col("revenue_7d").cast("double") / days).alias("avg_7d")
    )


def revenue_day_over_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue change against the previous calendar day (0 when it had no orders)."""
    daily = daily_completed_revenue(RetailSources(spark, source_dir).store_orders)
    prev = daily.select(F.date_add("report_date", 1).alias("report_date"), F.col("revenue").alias("prev_revenue"))
    joined = daily.join(prev, "report_date", "left").withColumn(
        "prev_revenue", F.coalesce(F.col("prev_revenue"), F.lit(0)).cast("decimal(28,2)")
    )
    return joined.select(
        "report_date",
        "revenue",
        "prev_revenue",
        (F.col("revenue") - F.col("prev_revenue")).cast("decimal(29,2)").alias("change"),
        F.when(F.col("prev_revenue") == 0, F.lit(None))
        .otherwise((F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"))
        .alias("change_ratio"),
    )


_DAILY_SQL = """
SELECT CAST(order_date AS DATE) AS report_date, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM store_orders WHERE status = 'Completed' AND order_date IS NOT NULL GROUP BY 1
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = f"""
SELECT report_date, revenue,
       CAST(SUM(revenue) OVER (ORDER BY report_date ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS running_revenue
FROM ({_DAILY_SQL})
"""

REVENUE_7DAY_MOVING_AVERAGE_SQL = f"""
WITH d AS ({_DAILY_SQL})
SELECT a.report_date, CAST(SUM(b.revenue) AS DECIMAL(38,2)) AS revenue_7d,
       CAST(SUM(b.revenue) AS DOUBLE) / 7 AS avg_7d
FROM d a JOIN d b ON b.report_date BETWEEN a.report_date - INTERVAL 6 DAY AND a.report_date
GROUP BY a.report_date
"""

REVENUE_DAY_OVER_DAY_SQL = f"""
WITH d AS ({_DAILY_SQL})
SELECT a.report_date, a.revenue, CAST(COALESCE(b.revenue, 0) AS DECIMAL(28,2)) AS prev_revenue,
       CAST(a.revenue - COALESCE(b.revenue, 0) AS DECIMAL(29,2)) AS change,
       CASE WHEN COALESCE(b.revenue, 0) = 0 THEN NULL
            ELSE CAST(a.revenue - COALESCE(b.revenue, 0) AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS change_ratio
FROM d a LEFT JOIN d b ON b.report_date = a.report_date - INTERVAL 1 DAY
"""
