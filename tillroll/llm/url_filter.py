"""Filtering web captures by lists that change over time.

A capture is judged by the list as it stood when the page was fetched.  Dated
changes to list entries become validity intervals, and every capture is
matched with the entries in force at its time: its host, the domains above
it, and each leading part of its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_URL = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"


def list_intervals(changes: DataFrame) -> DataFrame:
    """Intervals (entry, action, valid_from, valid_until) of a list's dated changes.

    ``changes`` has entry, changed_at and action: ``block``, ``allow`` or
    ``remove``.  An entry holds from its change to its next one, the end
    excluded; null ``valid_until`` means that it still holds.  Of changes to
    one entry at one time, block wins over allow and allow over remove.  Rows
    with a null entry, time or action are ignored.
    """
    strength = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).when(F.col("action") == "remove", 0)
    dated = (
        changes.select(F.lower(F.rtrim(F.col("entry"), F.lit("/."))).alias("entry"), "changed_at", strength.alias("strength"))
        .where("entry IS NOT NULL AND changed_at IS NOT NULL AND strength IS NOT NULL")
        .groupBy("entry", "changed_at")
        .agg(F.max("strength").alias("strength"))
    )
    until = F.lead("changed_at").over(Window.partitionBy("entry").orderBy("changed_at"))
    return (
        dated.withColumn("valid_until", until)
        .where("strength > 0")
        .select(
            "entry",
            F.when(F.col("strength") == 2, "block").otherwise("allow").alias("action"),
            F.col("changed_at").alias("valid_from"),
            "valid_until",
        )
    )


def entries_of(url: Column) -> Column:
    """All list entries that would cover a URL: domains, then host and path up to each slash."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, _URL, 2)), "/"), lambda s: s != "")
    paths = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(steps)), lambda i: i > 0),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i), "/")),
    )
    return F.when(host != "", F.concat(domains, paths)).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """The captures with ``verdict``: a struct of (action, entry, valid_from), or null if no entry covered them.

    The longest entry in force decides.  Each distinct URL and time is judged
    once, so a host that many captures share costs no more than its distinct
    pages.  Captures with a null URL or time, or a URL without a host, are
    covered by nothing.  A column named verdict is replaced.
    """
    intervals = list_intervals(changes)
    asked = captures.select(F.col(url).alias("url"), F.col(fetched_at).alias("fetched_at")).dropna().distinct()
    wanted = asked.select("url", "fetched_at", F.explode(entries_of(F.col("url"))).alias("entry"))
    in_force = F.expr("w.entry = i.entry AND w.fetched_at >= i.valid_from AND (i.valid_until IS NULL OR w.fetched_at < i.valid_until)")
    verdicts = (
        wanted.alias("w")
        .join(intervals.alias("i"), in_force)
        .groupBy("w.url", "w.fetched_at")
        .agg(F.max_by(F.struct("i.action", "i.entry", "i.valid_from"), F.length("i.entry")).alias("verdict"))
    )
    rows = captures.drop("verdict").alias("c")
    return rows.join(
        verdicts.alias("v"), (F.col(f"c.{url}") == F.col("v.url")) & (F.col(f"c.{fetched_at}") == F.col("v.fetched_at")), "left"
    ).select("c.*", "v.verdict")
