"""Products bought together: the product pairs found in the most completed orders.

Counting every pair inside every basket grows with the square of basket
size.  This job counts exactly but prunes first, a-priori style: a pair can
occur in at most as many orders as its rarer product, so once some pairs
are known to reach ``L`` orders, only products appearing in at least ``L``
orders can form a better pair.  ``L`` comes from exact counts among the few
most frequent products; the full pair count then runs only over products
that clear ``L``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import is_completed
from tillroll.operators.joins import pairs_within, semi_join_unique
from tillroll.sources.tables import RetailSources
from tillroll.sources.workspace import ensure_checkpoint_dir

# How many of the most frequent products seed the lower bound.
SEED_PRODUCTS = 64


def baskets(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of completed orders."""
    done = orders.where(is_completed()).select("order_id")
    return items.select("order_id", "product_id").join(done, "order_id").distinct()


def pair_counts(basket: DataFrame) -> DataFrame:
    """Orders per unordered product pair (product_a < product_b) within ``basket``.

    Pairs are formed per order by ``pairs_within``, which splits a very
    large basket over a grid of tasks, and counted with a partially aggregated group-by.
    """
    return (
        pairs_within(basket, "order_id", "product_id")
        .groupBy(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def top_pairs(basket: DataFrame, n: int = 20, seed_products: int = SEED_PRODUCTS) -> DataFrame:
    """The ``n`` pairs in the most orders (ties by product_a, product_b), ranked 1..n."""
    support = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
    seeds = support.orderBy(F.desc("support"), F.asc("product_id")).limit(seed_products).select("product_id")
    seed_counts = pair_counts(basket.join(F.broadcast(seeds), "product_id"))
    nth = seed_counts.orderBy(F.desc("orders")).limit(n).agg(F.min("orders"), F.count(F.lit(1))).first()
    # With n seed pairs known to reach nth[0] orders, no pair below that
    # bound can enter the top n; with fewer than n seed pairs keep all.
    bound = int(nth[0]) if nth[1] == n else 1
    frequent = support.where(F.col("support") >= bound).select("product_id")
    # A best seller sits in many baskets: the skew-safe semi-join spreads it.
    kept = semi_join_unique(basket, frequent, "product_id")
    counts = pair_counts(kept).where(F.col("orders") >= bound)
    order = [F.desc("orders"), F.asc("product_a"), F.asc("product_b")]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_a", "product_b", "orders"
    )


def frequently_bought_together(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The twenty product pairs that occur together in the most completed orders.

    The baskets feed three passes (supports, the bound, the final count), so
    they are written once to the shared checkpoint folder instead of
    joining lines and orders three times.
    """
    s = RetailSources(spark, source_dir)
    ensure_checkpoint_dir(spark)
    return top_pairs(baskets(s.store_orders, s.order_items).checkpoint(eager=True), n)


FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH b AS (
    SELECT DISTINCT i.order_id, i.product_id FROM order_items i JOIN store_orders o USING (order_id)
    WHERE o.status = 'Completed'),
p AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS orders
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY orders DESC, product_a, product_b) AS INTEGER) AS rank,
       product_a, product_b, orders
FROM p ORDER BY rank LIMIT 20
"""
