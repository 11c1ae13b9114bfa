"""Data-quality checks that cost one scan however many there are.

A check names a column and a rule.  ``no_nulls`` counts missing values
(null, and NaN in float columns); ``positive`` counts values below zero, so
zero and null pass.  All checks of a table are computed in one aggregation,
then turned into one row per check, in the order given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas


@dataclass(frozen=True)
class Check:
    rule: str  # "no_nulls" or "positive"
    column: str

    @property
    def name(self) -> str:
        prefix = "check_no_nulls_" if self.rule == "no_nulls" else "check_positive_"
        return prefix + self.column


def no_nulls(*columns: str) -> list[Check]:
    return [Check("no_nulls", c) for c in columns]


def positive(*columns: str) -> list[Check]:
    return [Check("positive", c) for c in columns]


def _offending(df: DataFrame, check: Check) -> Column:
    field = df.schema[check.column]
    col = F.col(check.column)
    if check.rule == "no_nulls":
        bad = col.isNull()
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            bad = bad | F.isnan(col)
        return F.count_if(bad)
    if check.rule == "positive":
        return F.count_if(col < 0)
    raise ValueError(f"unknown rule {check.rule!r}")


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One row per check: position (1-based), check, passed, info.

    Every check runs even when an earlier one fails.  An unknown column
    raises.  An empty table passes every check (all counts are 0).
    """
    spark = df.sparkSession
    if not checks:
        return spark.createDataFrame([], schemas.CHECK_RESULTS)
    for c in checks:
        if c.column not in df.columns:
            raise ValueError(f"unknown column {c.column!r}")
    counts = df.agg(*[_offending(df, c).alias(f"c{i}") for i, c in enumerate(checks)])
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c.name).alias("check"),
            F.col(f"c{i}").alias("n"),
            F.lit(" nulls found" if c.rule == "no_nulls" else " negative values found").alias("suffix"),
        )
        for i, c in enumerate(checks)
    ]
    return (
        counts.select(F.explode(F.array(*entries)).alias("e"))
        .select(
            F.col("e.position").cast("int").alias("position"),
            F.col("e.check").alias("check"),
            (F.col("e.n") == 0).alias("passed"),
            F.concat(F.col("e.n").cast("string"), F.col("e.suffix")).alias("info"),
        )
    )


def verdict(results: DataFrame) -> DataFrame:
    """One row: passed (AND of all checks; true with none), failed_checks, checks."""
    return results.agg(
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"),
        F.count_if(~F.col("passed")).cast("int").alias("failed_checks"),
        F.count(F.lit(1)).cast("int").alias("checks"),
    )
