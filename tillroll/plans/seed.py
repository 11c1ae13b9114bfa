"""Generating new orders and lines for existing users and products.

The generator draws, for each new order, a buyer uniformly from ``users``, a
time in the year before ``as_of``, a status and 1 to 5 lines; each line
draws a product uniformly (with replacement) and a quantity of 1 to 3, with
subtotal = unit price x quantity.  Draws are hashes of (seed, row ids), so
the output is the same at any parallelism.  Users and products are numbered
densely with a distributed numbering, and draws meet them through
equi-joins on that number, so neither table is collected.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.columns import seconds_between
from tillroll.operators.generate import draw_choice, draw_index, draw_int, draw_timestamp
from tillroll.operators.merge import append_rows
from tillroll.operators.ordering import with_row_index
from tillroll.plans.audits import fill_order_totals_table
from tillroll.sources.tables import RetailSources
from tillroll.sources.workspace import new_run_dir, path_exists, replace_tables, restore_replaced

# Order statuses the generator draws from, uniformly.
STATUSES = ["Completed", "Pending", "Cancelled"]

# The catalog of a new shop: name, category and unit price.
NEW_SHOP_CATALOG = [
    ("Laptop Gaming", "Electronics", 15_000_000),
    ("Mouse Wireless", "Electronics", 150_000),
    ("Keyboard Mechanical", "Electronics", 500_000),
    ("Monitor 24 inch", "Electronics", 2_000_000),
    ("Meja Kerja", "Furniture", 1_200_000),
    ("Kursi Ergonomis", "Furniture", 2_500_000),
    ("Lampu Belajar", "Furniture", 300_000),
    ("Kopi Arabika", "F&B", 75_000),
    ("Tumbler Keren", "Merchandise", 100_000),
    ("Kaos Developer", "Apparel", 120_000),
]

GENERATED_ORDERS_SCHEMA = T.StructType(
    [f for f in schemas.STORE_ORDERS.fields if f.name != "updated_at"] + [T.StructField("line_count", T.IntegerType())]
)


def generate_orders(
    users: DataFrame,
    products: DataFrame,
    existing_orders: DataFrame,
    n_orders: int = 500,
    seed: int = 0,
    as_of: str | _dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return (orders, lines) of ``n_orders`` new orders; no rows if users or products are empty.

    ``as_of`` defaults to the latest existing order time, in a shop without orders to now.  New order ids
    start above the largest existing one.  ``total_amount`` is the sum of
    the order's subtotals (null when a subtotal is null).
    """
    spark = users.sparkSession
    first_id = existing_orders.select(F.coalesce(F.max("order_id"), F.lit(0)) + 1).scalar()
    if as_of is not None:
        end = F.lit(str(as_of)).cast("timestamp_ntz")
    else:
        end = existing_orders.select(F.coalesce(F.max("order_date"), F.localtimestamp())).scalar()
    start = F.timestamp_add("YEAR", F.lit(-1), end)
    span = seconds_between(start, end)

    indexed_users = with_row_index(users.select("user_id"), "idx", order=[F.col("user_id").asc()], start=0)
    indexed_products = with_row_index(
        products.select("product_id", "price"), "idx", order=[F.col("product_id").asc()], start=0
    )
    # Both are read back from their checkpoints, so these counts are cheap.
    n_users = indexed_users.count()
    n_products = indexed_products.count()
    if n_users == 0 or n_products == 0:
        return (
            spark.createDataFrame([], GENERATED_ORDERS_SCHEMA),
            spark.createDataFrame([], schemas.ORDER_ITEMS),
        )

    gid = F.col("gid")
    headers = spark.range(n_orders).withColumnRenamed("id", "gid").select(
        "gid",
        (gid + first_id).alias("order_id"),
        draw_index(seed, "user", F.lit(n_users), gid).alias("idx"),
        draw_timestamp(seed, "order_date", start, span, gid).alias("order_date"),
        draw_choice(seed, "status", STATUSES, gid).alias("status"),
        draw_int(seed, "lines", 1, 5, gid).alias("line_count"),
    )
    orders = headers.join(indexed_users, "idx").drop("idx")

    line_no = F.col("line_no")
    lines = (
        orders.select("gid", "order_id", F.explode(F.sequence(F.lit(1), F.col("line_count"))).alias("line_no"))
        .withColumn("idx", draw_index(seed, "product", F.lit(n_products), gid, line_no))
        .withColumn("quantity", draw_int(seed, "quantity", 1, 3, gid, line_no))
        .join(indexed_products, "idx")
        .select(
            "order_id",
            "product_id",
            "quantity",
            (F.col("price") * F.col("quantity")).cast("decimal(18,2)").alias("price_at_purchase"),
        )
    )
    totals = lines.groupBy("order_id").agg(
        F.when(F.count_if(F.col("price_at_purchase").isNull()) > 0, F.lit(None))
        .otherwise(F.sum("price_at_purchase"))
        .cast("decimal(18,2)")
        .alias("total_amount")
    )
    out = orders.join(totals, "order_id").select(
        "order_id", "user_id", "order_date", "status", "total_amount", "line_count"
    )
    return out, lines


def seed_tables(
    spark: SparkSession,
    source_dir: str,
    orders_path: str,
    items_path: str,
    n_orders: int = 500,
    seed: int = 0,
    as_of: str | None = None,
) -> DataFrame:
    """Append generated orders and lines to their tables, then fill the totals.

    Orders are appended with a zero total first (as a header written before
    its lines), the lines are appended, and only then is each new order's
    total filled from its written lines.  Existing orders stay as they are.
    Returns the generated orders, whose draws are stored before any table
    changes, so the sources may be the target tables themselves.
    """
    s = RetailSources(spark, source_dir)
    orders, lines = generate_orders(s.users, s.products, s.store_orders, n_orders, seed, as_of)
    run = new_run_dir(spark, "seed_tables")
    orders.write.parquet(f"{run}/orders")
    orders = spark.read.parquet(f"{run}/orders")
    lines.write.parquet(f"{run}/lines")
    lines = spark.read.parquet(f"{run}/lines")
    headers = orders.select(
        "order_id", "user_id", "order_date", "status",
        F.lit(0).cast("decimal(18,2)").alias("total_amount"),
        F.current_timestamp().cast("timestamp_ntz").alias("updated_at"),
    )
    append_rows(headers, orders_path)
    append_rows(lines, items_path)
    written = spark.read.parquet(items_path).join(orders.select("order_id"), "order_id", "left_semi")
    fill_order_totals_table(spark, orders_path, written, null_if_any_null=True)
    filled = spark.read.parquet(orders_path).join(orders.select("order_id", "line_count"), "order_id")
    return filled.select("order_id", "user_id", "order_date", "status", "total_amount", "line_count")


def fill_new_shop(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    n_orders: int = 500,
    seed: int = 0,
    as_of: str | None = None,
) -> DataFrame:
    """Give a shop that has accounts but no products or orders a catalog and a year of orders up to ``as_of`` (now).

    Writes the tables products, store_orders and order_items in ``target_dir``,
    where the reports can read them, and returns one row per line.  A table
    that holds rows already stops the run; if it fails, all three stay as they were.
    Equal seeds and parameters give equal rows.
    """
    run = new_run_dir(spark, "fill_new_shop")
    target_dir = (target_dir or f"{run}/shop").rstrip("/")
    paths = {name: f"{target_dir}/{name}.parquet" for name in ("products", "store_orders", "order_items")}
    for path in paths.values():
        restore_replaced(spark, path)
        if path_exists(spark, path) and not spark.read.parquet(path).isEmpty():
            raise ValueError(f"the shop is not new: {path} holds rows")

    catalog = [(number, name, category, Decimal(price)) for number, (name, category, price) in enumerate(NEW_SHOP_CATALOG, 1)]
    products = spark.createDataFrame(catalog, schemas.PRODUCTS)
    no_orders = spark.createDataFrame([], schemas.STORE_ORDERS)
    orders, lines = generate_orders(RetailSources(spark, source_dir).users, products, no_orders, n_orders, seed, as_of)
    # Stored first: without ``as_of``, order times depend on when they are computed.
    orders.write.parquet(f"{run}/orders")
    orders = spark.read.parquet(f"{run}/orders").drop("line_count")
    replace_tables({
        paths["products"]: products,
        paths["store_orders"]: orders.withColumn("updated_at", F.col("order_date")),
        paths["order_items"]: lines,
    })
    shop = RetailSources(spark, target_dir)
    names = shop.products.select("product_id", "product_name", "category")
    return shop.store_orders.drop("updated_at").join(shop.order_items, "order_id").join(names, "product_id").select(
        "order_id", "user_id", "order_date", "status", "total_amount",
        "product_id", "product_name", "category", "quantity", "price_at_purchase",
    )
