"""Approximate reports: distinct buyers, order-value quantiles, heavy-hitter products.

These trade exactness for bounded memory per group: HyperLogLog++ for
distinct counts and Greenwald-Khanna summaries for quantiles, both merged
map-side so a hot day or month never gathers its raw rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import day_of, is_completed, month_of
from tillroll.sources.tables import RetailSources

# Relative standard deviation of the distinct-count sketch; 1% keeps every
# estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day with completed orders: estimated distinct buyers, exact order count."""
    orders = RetailSources(spark, source_dir).store_orders.where(is_completed() & F.col("order_date").isNotNull())
    return orders.groupBy(day_of("order_date").alias("report_date")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("buyers"), F.count(F.lit(1)).alias("orders")
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: approximate median, 90th and 99th percentile of completed order totals."""
    orders = RetailSources(spark, source_dir).store_orders.where(
        is_completed() & F.col("order_date").isNotNull() & F.col("total_amount").isNotNull()
    )
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        orders.groupBy(month_of("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "month",
            "orders",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def heavy_hitters(items: DataFrame, min_share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Products with about ``min_share`` of all rows or more, and their estimated share.

    One frequent-items sketch, merged map-side, in one scan.  Its counts are
    off by a few rows in ``tracked`` at most.
    """
    most = math.ceil(1 / min_share) + 1
    found = items.agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(product_id, {most}, {tracked})").alias("top")
    )
    share = F.col("top.count") / F.col("rows")
    return (
        found.select("rows", F.explode("top").alias("top"))
        .select(F.col("top.item").alias("product_id"), share.alias("share"))
        .where(F.col("product_id").isNotNull() & (F.col("share") >= min_share - 1 / tracked))
    )


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least one percent of all order lines, with their share."""
    return heavy_hitters(RetailSources(spark, source_dir).order_items)
