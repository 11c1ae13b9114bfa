"""Joins that stay balanced when one key holds a large share of the rows.

A lookup join attaches attributes of a dimension that has at most one row
per key (a product's category, a user's name) to a fact table.  When one key
is hot - a best-selling product can hold a tenth of all order lines - a plain
shuffle join sends all of that key's rows to one task.  ``lookup_join``
finds the hot keys first and spreads each over several salt buckets, copying
only the few matching dimension rows into every bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A key is hot when it holds at least this part of what one shuffle task would
# get if the rows were dealt out evenly.
HOT_PART_OF_TASK = 0.5

_ROWS = "__rows"
_BUCKETS = "__buckets"
_SALT = "__salt"


def hot_keys(keys: DataFrame, key: str, hot_share: float | None = None) -> list:
    """Keys holding at least ``hot_share`` of the rows, as (key, buckets) rows.

    ``keys`` is any frame with the key column - usually a one-column scan of
    the base table.  One job counts rows per key and in total (GROUPING
    SETS, partially aggregated) and keeps the largest 1/hot_share + 1
    counts: at most 1/hot_share keys can reach the share, and the total
    outranks every key, so the hot keys and the total are all among them.
    By default the share follows the number of shuffle partitions.
    Each hot key gets about ``rows / (hot_share * total)`` buckets, so every
    bucket ends up the size of an ordinary key at the threshold.
    """
    if hot_share is None:
        tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_share = min(0.01, HOT_PART_OF_TASK / tasks)
    counted = keys.where(F.col(key).isNotNull()).select(key)
    limit = int(math.ceil(1 / hot_share)) + 1
    top = (
        counted.groupingSets([[key], []], key)
        .agg(F.grouping_id().alias("__total"), F.count(F.lit(1)).alias(_ROWS))
        .orderBy(F.desc(_ROWS))
        .limit(limit)
        .collect()
    )
    totals = [r[_ROWS] for r in top if r["__total"] == 1]
    if not totals:
        return []
    threshold = max(totals[0] * hot_share, 1.0)
    return [
        Row(**{key: r[key], _BUCKETS: int(math.ceil(r[_ROWS] / threshold))})
        for r in top
        if r["__total"] == 0 and r[_ROWS] >= threshold
    ]


def _hot_frame(spark, rows: list, key_field: T.StructField) -> DataFrame:
    schema = T.StructType([key_field, T.StructField(_BUCKETS, T.IntegerType())])
    return F.broadcast(spark.createDataFrame(rows, schema))


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    key_source: DataFrame | None = None,
    hot_share: float | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dim`` (at most one row per key) on ``key``, salting hot keys.

    ``how`` is ``inner`` or ``left``.  Rows of a hot key get a salt in
    ``[0, buckets)`` and the dimension row of that key is repeated once per
    salt, so the hot key's rows spread over ``buckets`` join tasks.  Other
    keys keep salt 0 and join as usual; Spark still picks a broadcast join
    when the dimension is small enough by its own size checks.

    The salt is a hash of the whole fact row, never a random number, so a
    task recomputed after an executor loss sends every row to the same
    bucket as before.  Identical rows share a bucket: callers whose facts
    may hold many copies of one row collapse them to a count first.

    ``key_source`` names where to count keys (defaults to ``facts``); pass a
    one-column scan of the base table when ``facts`` is an expensive plan.
    Finding the hot keys is one small job run when the join is built (or
    pass ``hot``, the rows of an earlier ``hot_keys`` call, when the same
    keys are joined repeatedly); with no hot key the join is a plain one.  The result is exact: each fact row
    meets each matching dimension row once.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    if hot is not None:
        rows = hot
    else:
        rows = hot_keys(key_source if key_source is not None else facts.select(key), key, hot_share)
    if not rows:
        return facts.join(dim, key, how)
    # At most 1/hot_share rows, used on both sides as a small local table.
    hot = _hot_frame(facts.sparkSession, rows, facts.schema[key])
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    salted_facts = (
        facts.join(hot, key, "left")
        .withColumn(
            _SALT,
            F.when(F.col(_BUCKETS).isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col(_BUCKETS)).cast("int")),
        )
        .drop(_BUCKETS)
    )
    salted_dim = (
        dim.join(hot, key, "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_BUCKETS), F.lit(1)) - 1)))
        .drop(_BUCKETS)
    )
    return salted_facts.join(salted_dim, [key, _SALT], how).drop(_SALT)


def semi_join_unique(facts: DataFrame, keys: DataFrame, key: str, key_source: DataFrame | None = None) -> DataFrame:
    """Fact rows whose key is in ``keys`` (a frame of distinct keys), skew-safe."""
    return lookup_join(facts, keys.select(key), key, "inner", key_source=key_source)


def anti_join_unique(facts: DataFrame, dim: DataFrame, key: str, key_source: DataFrame | None = None) -> DataFrame:
    """Fact rows whose key has no row in ``dim`` (unique on key), skew-safe.

    Null keys never match, so their rows are kept, as in SQL's NOT EXISTS.
    """
    hit = dim.select(key).distinct().withColumn("__hit", F.lit(True))
    return lookup_join(facts, hit, key, "left", key_source=key_source).where(F.col("__hit").isNull()).drop("__hit")


#: Items on each side of a grid cell: one task makes at most about this number squared pairs.
CELL_ITEMS = 1000


def pairs_within(df: DataFrame, group: str, item: str, cell_items: int = CELL_ITEMS) -> DataFrame:
    """Every pair (item_a < item_b) of distinct items sharing a group, one row per pair and group.

    ``df`` holds distinct (group, item) rows.  A plain self-join on ``group``
    makes one task produce all pairs of a group, which grow with the square
    of its size.  A group of more than ``cell_items`` items is therefore split
    into a g x g grid: each side's items fall into one of g cells by a hash of
    the item, the left side is repeated for every column of the grid and the
    right side for every row, and each cell joins separately, so every pair
    meets in exactly one cell.
    """
    large = df.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / cell_items).cast("int").alias("__g")).where("__g > 1")

    def side(own: str, cell: str, other: str) -> DataFrame:
        g = F.coalesce(F.col("__g"), F.lit(1))
        return (
            df.select(group, F.col(item).alias(own))
            .join(large, group, "left")
            .withColumn(cell, F.pmod(F.xxhash64(F.col(own)), g).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), g - 1)))
            .drop("__g")
        )

    pairs = side("item_a", "__row", "__col").join(side("item_b", "__col", "__row"), [group, "__row", "__col"])
    return pairs.where(F.col("item_a") < F.col("item_b")).drop("__row", "__col")
