"""Wide exports of the shop tables for downstream analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.columns import month_of
from tillroll.operators.joins import lookup_join
from tillroll.sources.files import write_parquet
from tillroll.sources.tables import RetailSources
from tillroll.sources.workspace import new_run_dir

ENRICHED_COLUMNS = [
    "order_id", "product_id", "quantity", "price_at_purchase", "user_id", "order_date", "status",
    "total_amount", "product_name", "category", "unit_price", "order_month",
]


def enriched_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its order's and product's attributes (null when missing).

    The product lookup is skew-safe, so a
    best-selling product's lines spread over several join tasks.
    """
    with_orders = items.join(
        orders.select("order_id", "user_id", "order_date", "status", "total_amount"), "order_id", "left"
    )
    with_products = lookup_join(
        with_orders,
        products.select("product_id", "product_name", "category", F.col("price").alias("unit_price")),
        "product_id",
        "left",
        key_source=items.select("product_id"),
    )
    return with_products.withColumn("order_month", month_of("order_date")).select(*ENRICHED_COLUMNS)


ENRICHED_SCHEMA = T.StructType(
    schemas.ORDER_ITEMS.fields
    + [f for f in schemas.STORE_ORDERS.fields if f.name in ("user_id", "order_date", "status", "total_amount")]
    + [
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", schemas.MONEY),
        T.StructField("order_month", T.DateType()),
    ]
)


def write_enriched_lines(df: DataFrame, out_path: str) -> DataFrame:
    """Write the wide line table partitioned by order month; return it as read back."""
    # Rebalance by month: AQE splits a heavy month over several tasks and
    # packs light months together, so files come out at a steady size.
    write_parquet(df.hint("rebalance", "order_month"), out_path, partition_by=["order_month"])
    return df.sparkSession.read.schema(ENRICHED_SCHEMA).parquet(out_path).select(*ENRICHED_COLUMNS)


def order_lines_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide fact table of every order line, written partitioned by order month."""
    s = RetailSources(spark, source_dir)
    out = new_run_dir(spark, "order_lines_enriched") + "/order_lines_enriched"
    return write_enriched_lines(enriched_lines(s.store_orders, s.order_items, s.products), out)


ORDER_LINES_ENRICHED_SQL = """
SELECT i.order_id, i.product_id, i.quantity, i.price_at_purchase, o.user_id, o.order_date, o.status,
       o.total_amount, p.product_name, p.category, p.price AS unit_price,
       CAST(date_trunc('month', o.order_date) AS DATE) AS order_month
FROM order_items i LEFT JOIN store_orders o USING (order_id) LEFT JOIN products p USING (product_id)
"""
