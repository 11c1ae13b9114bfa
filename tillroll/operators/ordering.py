"""Global orderings computed without funnelling rows through one task.

A window with no PARTITION BY (a running total over all days, a row number
over all users) runs in a single task.  These operators instead range-
partition the rows on the ordering, fix that layout with a reliable
checkpoint, count or sum each partition (one small row per partition,
collected), and add each partition's offset to a per-partition window.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.workspace import ensure_checkpoint_dir

_PID = "__pid"


def _layout(df: DataFrame, order: list[Column] | None, partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if order and partitions:
        laid = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    elif order:
        # Without a fixed count, adaptive execution sizes the ranges to the data.
        laid = df.repartitionByRange(*order).sortWithinPartitions(*order)
    else:
        laid = df
    # The checkpoint pins partition contents, so the offsets computed below
    # stay valid if a task is retried; range bounds come from a sample and
    # could otherwise move.
    return laid.withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)


def _offsets(laid: DataFrame, measure: Column, within: str | None, value_type: T.DataType) -> DataFrame:
    """Exclusive prefix of per-partition sums of ``measure``, and each group's total.

    The sums are one row per partition, so they are collected and the prefix
    is taken on the Spark driver; the result goes back as a small local table:
    (partition, [group,] __off, __total).  With ``within`` only groups that
    span partitions are in it: the layout is sorted by group, so a partition
    shares at most its first and its last group with others.
    """
    keys = [_PID] + ([within] if within else [])
    sums = laid.groupBy(*keys).agg(F.sum(measure).alias("__t"))
    if within:
        edge = Window.partitionBy(_PID)
        key = F.struct(F.col(within).isNotNull(), F.col(within))
        sums = sums.select("*", F.min(key).over(edge).alias("__first"), F.max(key).over(edge).alias("__last"))
        sums = sums.where((key == F.col("__first")) | (key == F.col("__last"))).select(*keys, "__t")
    zero = decimal.Decimal(0) if isinstance(value_type, T.DecimalType) else 0
    by_group: dict = {}
    for row in sums.collect():
        by_group.setdefault(row[within] if within else None, []).append((row[_PID], row["__t"] or zero))
    rows = []
    for group, parts in by_group.items():
        parts.sort()
        group_total = sum((t for _, t in parts), zero)
        running = zero
        for pid, t in parts:
            rows.append((pid, group, running, group_total) if within else (pid, running, group_total))
            running += t
    fields = [T.StructField(_PID, T.IntegerType())]
    if within:
        fields.append(laid.schema[within])
    fields += [T.StructField("__off", value_type), T.StructField("__total", value_type)]
    return F.broadcast(laid.sparkSession.createDataFrame(rows, T.StructType(fields)))


def with_row_index(
    df: DataFrame,
    name: str,
    order: list[Column] | None = None,
    start: int = 1,
    partitions: int | None = None,
    within: str | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """Add dense row numbers ``start, start+1, ...`` in ``order`` (any order if None).

    With ``within`` the numbering restarts for each value of that column,
    and all groups share one range-partitioned layout.  With ``count_name``
    each row also gets the number of rows of its group (of the frame when no
    ``within``), which an NTILE needs.  ``order`` must be a total order
    (include a unique tie-break) for the numbering to be repeatable.
    """
    full = ([F.col(within)] if within else []) + list(order or [])
    laid = _layout(df, full or None, partitions)
    keys = [_PID] + ([within] if within else [])
    offsets = _offsets(laid, F.lit(1), within, T.LongType())
    frame = Window.partitionBy(*keys)
    if order:
        within_rank = F.row_number().over(frame.orderBy(*order))
    else:
        within_rank = F.row_number().over(frame.orderBy(F.monotonically_increasing_id()))
    before = F.coalesce(F.col("__off"), F.lit(0))
    out = laid.join(offsets, keys, "left").withColumn(name, (before + within_rank - 1 + F.lit(start)).cast("bigint"))
    if count_name:
        # A group that is not in the offsets lies whole in one partition.
        out = out.withColumn(count_name, F.coalesce(F.col("__total"), F.count(F.lit(1)).over(frame)))
    return out.drop("__off", "__total", _PID)


def running_sum(
    df: DataFrame,
    value: str,
    name: str,
    order: list[Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` over a total ``order`` of the rows."""
    laid = _layout(df, order, partitions)
    value_type = df.schema[value].dataType
    if isinstance(value_type, T.DecimalType):
        value_type = T.DecimalType(38, value_type.scale)
    elif isinstance(value_type, (T.IntegerType, T.ShortType, T.ByteType)):
        value_type = T.LongType()
    offsets = _offsets(laid, F.col(value), None, value_type)
    w = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        laid.join(offsets, _PID)
        .withColumn(name, F.col("__off") + F.sum(value).over(w))
        .drop("__off", "__total", _PID)
    )


def ntile_of(position: Column, count: Column, tiles: int) -> Column:
    """The tile (1..tiles) of a 1-based position among ``count`` ordered rows.

    Tiles are consecutive and differ in size by at most one, earlier tiles
    taking the extra rows - the rule of SQL's NTILE.
    """
    base = F.floor(count / tiles)
    extra = count % tiles
    big = base + 1
    in_big = position <= extra * big
    return F.when(in_big, F.ceil(position / big)).otherwise(
        extra + F.ceil((position - extra * big) / base)
    ).cast("int")
