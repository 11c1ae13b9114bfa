"""Repeatable random draws for generating tables on executors.

Every draw is a hash of (seed, tag, row ids), never ``rand()``, so the same
seed and parameters produce the same rows whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import hashed_uniform


def draw_int(seed: int, tag: str, low: int, high: int, *ids: Column) -> Column:
    """Uniform integer in [low, high], both ends included."""
    return (F.pmod(hashed_uniform(seed, tag, *ids), F.lit(high - low + 1)) + F.lit(low)).cast("int")


def draw_index(seed: int, tag: str, size: Column, *ids: Column) -> Column:
    """Uniform index in [0, size) for a size known only at run time."""
    return F.pmod(hashed_uniform(seed, tag, *ids), size)


def draw_choice(seed: int, tag: str, values: list[str], *ids: Column) -> Column:
    """Uniform pick from a fixed list of strings."""
    idx = F.pmod(hashed_uniform(seed, tag, *ids), F.lit(len(values))) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def draw_timestamp(seed: int, tag: str, start: Column, seconds: Column, *ids: Column) -> Column:
    """Uniform whole-second timestamp in [start, start + seconds]."""
    offset = F.pmod(hashed_uniform(seed, tag, *ids), seconds + 1)
    return F.timestamp_add("SECOND", offset, start)


def minute_series(spark, n: int, start: str):
    """Ids 1..n with timestamps one minute apart from ``start`` (id 1 at ``start``)."""
    first = F.lit(start).cast("timestamp_ntz")
    return spark.range(1, n + 1).select(
        F.col("id").alias("order_id"),
        F.timestamp_add("MINUTE", F.col("id") - 1, first).alias("order_date"),
    )
