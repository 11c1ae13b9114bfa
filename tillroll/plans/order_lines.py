"""Order lines without those that were sent twice."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.partitioning import spread_by
from tillroll.sources.tables import RetailSources
from tillroll.sources.workspace import new_run_dir, replace_table

log = logging.getLogger(__name__)

_LINE = schemas.ORDER_ITEMS.names


def repeated_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders that hold equal lines, and what their total says about them.

    ``with_repeats`` and ``without_repeats`` are the sums of the order's
    subtotals over all lines and over one of each set of equal lines;
    ``repeats`` is the number of lines between the two.  ``resent`` is true if
    only the second sum is the order's total, and ``unclear`` if neither is.
    """
    # Counting equal lines first keeps a very long order from filling one task.
    # Most lines are unique, so they are dealt out before they are counted.
    rows = items.count()
    sets = spread_by(items, rows, *_LINE).groupBy(*_LINE).agg(F.count("*").alias("n"))
    price = F.coalesce("price_at_purchase", F.lit(0))
    sums = (
        spread_by(sets, rows, "order_id")
        .groupBy("order_id")
        .agg(
            F.sum(price * F.col("n")).cast("decimal(28,2)").alias("with_repeats"),
            F.sum(price).cast("decimal(28,2)").alias("without_repeats"),
            F.sum(F.col("n") - 1).alias("repeats"),
        )
        .where("repeats > 0")
    )
    all_fit, once_fit = (
        F.coalesce(F.col(c) == F.col("total_amount"), F.lit(False)) for c in ("with_repeats", "without_repeats")
    )
    return sums.join(orders.select("order_id", "total_amount"), "order_id", "left").select(
        "order_id", "total_amount", "with_repeats", "without_repeats", "repeats",
        (once_fit & ~all_fit).alias("resent"), (~once_fit & ~all_fit).alias("unclear"),
    )


def order_lines_without_resends(
    spark: SparkSession, source_dir: str, target_path: str | None = None, unclear_path: str | None = None
) -> DataFrame:
    """Write the order lines without those sent twice to ``target_path``, and return them.

    Some equal lines were sent again, others are real repeat purchases.  An
    order's total tells them apart: where it fits only if each line counts
    once, repeats are removed.  Orders whose total fits neither way keep all
    lines and are listed, with both sums, at ``unclear_path`` (by default beside
    the lines).  Cleaning the result again removes nothing more.
    """
    s, run = RetailSources(spark, source_dir), new_run_dir(spark, "order_lines_without_resends")
    target_path = target_path or f"{run}/order_items"
    repeated_lines(s.order_items, s.store_orders).write.parquet(f"{run}/repeated_lines")
    found = spark.read.parquet(f"{run}/repeated_lines")
    resent = found.where("resent")
    once = s.order_items.join(resent.select("order_id"), "order_id", "left_semi").select(*_LINE).distinct()
    kept = s.order_items.join(resent.select("order_id"), "order_id", "left_anti").select(*_LINE).unionAll(once)
    replace_table(kept, target_path)
    unclear = found.where("unclear").select("order_id", "total_amount", "with_repeats", "without_repeats")
    replace_table(unclear, unclear_path or f"{target_path.rstrip('/')}_unclear")
    log.info("removed %d order lines that were sent twice", resent.agg(F.coalesce(F.sum("repeats"), F.lit(0))).first()[0])
    return spark.read.parquet(target_path)


ORDER_LINES_WITHOUT_RESENDS_SQL = """
WITH c AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, product_id, quantity, price_at_purchase) AS n FROM order_items
), t AS (
    SELECT order_id, SUM(COALESCE(price_at_purchase, 0)) AS every, SUM(COALESCE(price_at_purchase, 0)) FILTER (n = 1) AS once
    FROM c GROUP BY order_id
), r AS (SELECT order_id FROM t JOIN store_orders USING (order_id) WHERE once = total_amount AND every <> total_amount)
SELECT order_id, product_id, quantity, price_at_purchase FROM c WHERE n = 1 OR order_id NOT IN (SELECT order_id FROM r)
"""
