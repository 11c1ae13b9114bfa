"""How document filters overlap: what each one removes in every order they could run in.

A document's failures are one number with a bit for each filter it fails.  All
orders of the filters follow from how many documents show each combination of
bits, so the texts are read once however many orders are reported.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import hot_keys

#: Filters by name; a filter's place in this string is its bit.
FILTERS = "ABCDE"
#: The filter that removes copies.  It compares documents; the others look at one text.
COPIES = "E"


def text_conditions(text: Column) -> dict[str, Column]:
    """Failure conditions of the filters that look at one text, which must not be null."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def later_copies(texts: DataFrame) -> DataFrame:
    """Rows of ``texts`` (doc_id, hash, text and more) whose text a smaller doc_id has too.

    Each text's smallest doc_id is found first, which shrinks a large group of
    copies before it is shuffled.  The copies of a very common text are dealt
    over several tasks, and its one earlier row is repeated for each of them.
    """
    earlier = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    earlier, salt = earlier.where("copies > 1").drop("copies"), F.lit(0)
    common = hot_keys(texts.select("hash"), "hash")
    if common:
        # Bounded: only so many texts can each hold a given share of all rows.
        buckets = F.broadcast(texts.sparkSession.createDataFrame(common, "hash bigint, buckets int"))
        texts, earlier = texts.join(buckets, "hash", "left"), earlier.join(buckets, "hash", "left")
        spread = F.coalesce("buckets", F.lit(1))
        salt = F.pmod(F.xxhash64("doc_id"), spread)
        earlier = earlier.withColumn("salt", F.explode(F.sequence(F.lit(0), spread - 1))).drop("buckets")
    else:
        earlier = earlier.withColumn("salt", F.lit(0))
    left, right = texts.withColumn("salt", salt.cast("int")).alias("l"), earlier.alias("r")
    same = [F.col(f"l.{name}") == F.col(f"r.{name}") for name in ("hash", "salt", "text")]
    return left.join(right, [*same, F.col("r.doc_id") < F.col("l.doc_id")], "left_semi")


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and combination of failed filters: part, bits, rows, good, toxic.

    ``docs`` holds doc_id, source and text, ``labels`` doc_id, quality and
    toxic; other columns are ignored.  A null text counts as empty and a null
    source as ''.  Repeated rows each count; a copy is a later one only if its
    doc_id is larger, so rows with one doc_id, or with none, are no copies of each
    other.  If a doc_id has several labels, one that says good or toxic decides.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.xxhash64(text).alias("hash"), text.alias("text"))
    bits = sum(
        (F.when(condition, 1 << FILTERS.index(name)).otherwise(0) for name, condition in text_conditions(F.col("text")).items()),
        F.lit(0),
    )
    key = ["doc_id", "part", "hash"]
    failures = rows.select(*key, bits.alias("bits"), F.lit(1).alias("rows")).unionAll(
        later_copies(rows).select(*key, F.lit(1 << FILTERS.index(COPIES)), F.lit(0))
    )
    judged = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    documents = failures.groupBy(*key).agg(F.bit_or("bits").alias("bits"), F.sum("rows").alias("rows"))
    return (
        documents.join(judged, "doc_id", "left")
        .groupBy("part", "bits")
        .agg(
            F.sum("rows").alias("rows"),
            *(F.sum(F.col("rows") * F.coalesce(label, F.lit(0))).alias(label) for label in ("good", "toxic")),
        )
    )


def audit_orders(combinations: DataFrame) -> DataFrame:
    """What each step of every order of the filters removes, from the counts of :func:`count_failures`.

    One row for each part, order and step.  ``shapley`` adds up what the
    step's filter removes over all orders: a document that fails k filters
    meets each of them first in one k-th of the orders.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = [
        (order, step + 1, 1 << FILTERS.index(name), sum(1 << FILTERS.index(earlier) for earlier in order[:step]))
        for order in orders
        for step, name in enumerate(order)
    ]
    listed = F.from_json(
        F.lit("[" + ",".join(f'{{"filter_order":"{o}","step":{s},"own":{own},"before":{before}}}' for o, s, own, before in steps) + "]"),
        "array<struct<filter_order: string, step: int, own: int, before: int>>",
    )
    # At most one entry for each combination of filters.
    counts = combinations.groupBy("part").agg(F.collect_list(F.struct("bits", "rows", "good", "toxic")).alias("counts"))
    steps_of = counts.select("part", "counts", F.explode(listed).alias("s")).select("part", "counts", "s.*")

    def total(condition, value=lambda c: c["rows"]) -> Column:
        return F.aggregate(
            "counts", F.lit(0).cast("bigint"), lambda sum_, c: sum_ + F.when(condition(c["bits"]), value(c)).otherwise(0)
        )

    own, before = F.col("own"), F.col("before")

    def removed(bits: Column) -> Column:
        return (bits.bitwiseAND(own) != 0) & (bits.bitwiseAND(before) == 0)

    return steps_of.select(
        "part",
        "filter_order",
        "step",
        total(lambda bits: bits.bitwiseAND(own.bitwiseOR(before)) == 0).alias("kept"),
        total(removed).alias("removed"),
        total(lambda bits: (bits.bitwiseAND(own) != 0) & (bits.bitwiseAND(before) != 0)).alias("redundant"),
        total(lambda bits: bits == own).alias("unique_fails"),
        total(removed, lambda c: c["good"]).alias("good_lost"),
        total(removed, lambda c: c["toxic"]).alias("toxic_lost"),
        total(
            lambda bits: bits.bitwiseAND(own) != 0,
            lambda c: (c["rows"] * len(orders) / F.bit_count(c["bits"])).cast("bigint"),
        ).alias("shapley"),
    )
