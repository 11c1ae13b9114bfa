"""Synthetic transactions exports of any size, built on the executors.

Rows are numbered 1..n, one a minute from ``start``; product name,
category, quantity and price are drawn independently and uniformly by
hashing (seed, column, order id), so a given seed yields the same export at
any parallelism.  Written as a headed CSV it is the input the category
report and the balanced export read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.generate import draw_choice, draw_int, minute_series
from tillroll.sources.files import write_csv

# Product names and categories of the export, drawn independently of each other.
PRODUCT_NAMES = ["Laptop", "Mouse", "Monitor", "Keyboard"]
CATEGORIES = ["Electronics", "Accessories"]
# Quantity 1 to 9 and price 100,000 to 4,999,999, both ends included.
QUANTITY_RANGE = (1, 9)
PRICE_RANGE = (100_000, 4_999_999)


def generate_transactions(
    spark: SparkSession, n: int = 100_000, seed: int = 0, start: str = "2024-01-01 00:00:00"
) -> DataFrame:
    """A transactions export of ``n`` rows with the declared export schema."""
    oid = F.col("order_id")
    rows = minute_series(spark, n, start).select(
        oid,
        draw_choice(seed, "product_name", PRODUCT_NAMES, oid).alias("product_name"),
        draw_choice(seed, "category", CATEGORIES, oid).alias("category"),
        draw_int(seed, "quantity", *QUANTITY_RANGE, oid).alias("quantity"),
        draw_int(seed, "price", *PRICE_RANGE, oid).cast("bigint").alias("price"),
        "order_date",
    )
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TRANSACTIONS.fields])


def write_transactions_csv(spark: SparkSession, path: str, n: int = 100_000, seed: int = 0) -> None:
    """Generate an export and write it as a headed CSV folder, replacing earlier output."""
    write_csv(generate_transactions(spark, n, seed), path)
