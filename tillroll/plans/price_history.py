"""What order lines and sales say about the catalog's price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import is_completed
from tillroll.operators.joins import lookup_join
from tillroll.sources.tables import RetailSources


def with_price_then(lines: DataFrame, prices: DataFrame, key_source: DataFrame | None = None) -> DataFrame:
    """``lines`` (product_id, order_date and more) with ``price_then``, the price in force at order_date.

    An as-of join: each product's prices travel as one sorted set, and the
    latest one that had started is picked where line and product meet.  A best
    seller's lines are spread over several tasks.  ``price_then`` is null for a
    null date, before the first price, and where the price itself is null.
    """
    history = prices.groupBy("product_id").agg(F.collect_set(F.struct("valid_from", "price")).alias("history"))
    joined = lookup_join(lines, history, "product_id", "left", key_source=key_source)
    started = F.filter("history", lambda p: p["valid_from"] <= F.col("order_date"))
    return joined.withColumn("price_then", F.array_max(started)["price"]).drop("history")


def order_line_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose subtotal does not fit today's price and that of the order's time alike, and why."""
    s = RetailSources(spark, source_dir)
    lines = s.order_items.where("quantity IS NOT NULL AND price_at_purchase IS NOT NULL")
    dated = lines.join(s.store_orders.select("order_id", "order_date"), "order_id", "left")
    keys = s.order_items.select("product_id")
    known = lookup_join(dated, s.products.select("product_id", F.col("price").alias("price_now")), "product_id", key_source=keys)
    priced = with_price_then(known, s.product_prices, keys)

    def fits(price: str):
        return F.coalesce(F.col(price) * F.col("quantity") == F.col("price_at_purchase"), F.lit(False))

    then, now = fits("price_then"), fits("price_now")
    finding = (
        F.when(F.col("price_then").isNull(), F.when(~now, "no price known"))
        .when(then & ~now, "price change")
        .when(now & ~then, "change missed")
        .when(~now & ~then, "wrong subtotal")
    )
    found = priced.withColumn("finding", finding).where("finding IS NOT NULL")
    return found.select("order_id", "product_id", "quantity", "price_at_purchase", "price_then", "price_now", "finding")


def price_changes(prices: DataFrame) -> DataFrame:
    """Every change of a product's price: product_id, valid_from, old_price and new_price.

    A row that is null, or that follows a null, is no change.
    """
    by_time = Window.partitionBy("product_id").orderBy("valid_from")
    once = prices.dropDuplicates(["product_id", "valid_from"])
    steps = once.select("product_id", "valid_from", F.lag("price").over(by_time).alias("old_price"), F.col("price").alias("new_price"))
    return steps.where("old_price <> new_price")


def price_change_sales_effect(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Completed units sold in the ``days`` before and after every price change.

    Changes and sales meet by product and period of ``days`` days, so a best
    seller is spread over its periods, and a sale meets every change near it.
    Sales of one moment are added up before they are sent.
    """
    s = RetailSources(spark, source_dir)
    orders = s.store_orders.where(is_completed() & F.col("order_date").isNotNull()).select("order_id", "order_date")

    def period(ts: str) -> Column:
        return F.floor(F.unix_date(F.to_date(ts)) / days)

    sales = (
        s.order_items.select("order_id", "product_id", "quantity")
        .join(orders, "order_id")
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
        .withColumn("period", period("order_date"))
    )
    # A sale near a change lies in the change's own period or in one beside it.
    own = period("valid_from")
    changes = price_changes(s.product_prices).withColumn("period", F.explode(F.array(own - 1, own, own + 1)))
    start, end = (F.timestamp_add("DAY", F.lit(n), F.col("valid_from")) for n in (-days, days))
    sold = F.col("order_date")

    def units(within: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(within, F.col("units"))), F.lit(0)).cast("bigint").alias(name)

    # Both sides grow with the shop: Spark underrates the repeated changes and would copy them to every task.
    return (
        changes.hint("merge")
        .join(sales, ["product_id", "period"], "left")
        .groupBy("product_id", "valid_from", "old_price", "new_price")
        .agg(
            units((sold >= start) & (sold < F.col("valid_from")), "units_before"),
            units((sold >= F.col("valid_from")) & (sold < end), "units_after"),
        )
    )


ORDER_LINE_PRICE_AUDIT_SQL = """
WITH l AS (
    SELECT i.*, o.order_date, p.price AS price_now
    FROM order_items i JOIN products p USING (product_id) LEFT JOIN store_orders o ON o.order_id = i.order_id
    WHERE quantity IS NOT NULL AND price_at_purchase IS NOT NULL
), h AS (SELECT DISTINCT * FROM product_prices
), f AS (
    SELECT l.*, h.price AS price_then,
           COALESCE(h.price * quantity = price_at_purchase, false) AS fits_then,
           COALESCE(price_now * quantity = price_at_purchase, false) AS fits_now
    FROM l ASOF LEFT JOIN h ON l.product_id = h.product_id AND l.order_date >= h.valid_from
), g AS (
    SELECT *, CASE WHEN price_then IS NULL THEN CASE WHEN NOT fits_now THEN 'no price known' END
                   WHEN fits_then AND NOT fits_now THEN 'price change'
                   WHEN fits_now AND NOT fits_then THEN 'change missed'
                   WHEN NOT fits_now THEN 'wrong subtotal' END AS finding
    FROM f)
SELECT order_id, product_id, quantity, price_at_purchase, price_then, price_now, finding FROM g WHERE finding IS NOT NULL
"""

PRICE_CHANGE_SALES_EFFECT_SQL = """
WITH c AS (
    SELECT * FROM (
        SELECT product_id, valid_from, LAG(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price, price AS new_price
        FROM (SELECT DISTINCT * FROM product_prices))
    WHERE old_price <> new_price
), s AS (
    SELECT i.product_id, o.order_date, i.quantity FROM order_items i JOIN store_orders o USING (order_id) WHERE o.status = 'Completed')
SELECT c.product_id, c.valid_from, ANY_VALUE(old_price) AS old_price, ANY_VALUE(new_price) AS new_price,
       CAST(COALESCE(SUM(quantity) FILTER (order_date < c.valid_from), 0) AS BIGINT) AS units_before,
       CAST(COALESCE(SUM(quantity) FILTER (order_date >= c.valid_from), 0) AS BIGINT) AS units_after
FROM c LEFT JOIN s ON s.product_id = c.product_id
 AND s.order_date >= c.valid_from - INTERVAL 7 DAY AND s.order_date < c.valid_from + INTERVAL 7 DAY
GROUP BY c.product_id, c.valid_from
"""
