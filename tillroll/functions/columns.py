"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one status value the sales reports count, compared exactly as stored:
# case and spaces matter, so 'completed' and 'Completed ' are not completed.
COMPLETED = "Completed"


def is_completed(status: str = "status") -> Column:
    """True only for the exact status value ``Completed``; null is false."""
    return F.col(status) == F.lit(COMPLETED)


def day_of(ts: str) -> Column:
    """Calendar date of a zone-less timestamp (the time of day dropped)."""
    return F.to_date(F.col(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one zone-less timestamp to another, by the clock.

    Spark's own difference goes through the session time zone, which loses
    or adds an hour where that zone changes its clocks.
    """

    def of_day(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)

    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return (days * 86400 + of_day(end) - of_day(start)).cast("bigint")


def month_of(ts: str) -> Column:
    """First day of the timestamp's calendar month, as a DATE."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def sum_or_zero(col: str) -> Column:
    """Sum that treats 'no values' as 0 rather than null, keeping the type."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(28,2)"))


def hashed_uniform(seed: int, tag: str, *ids: Column) -> Column:
    """A 60-bit non-negative integer drawn from (seed, tag, ids) by MD5.

    The value depends only on its inputs, never on partitioning or task
    order, so a generator built on it gives the same rows at any
    parallelism and on any rerun.  Reduce it with ``pmod`` to draw from a
    range.
    """
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[c.cast("string") for c in ids])
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")


def trimmed_lower(col: str) -> Column:
    """Outer white space of any script removed and letters lower-cased; null stays null."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))
