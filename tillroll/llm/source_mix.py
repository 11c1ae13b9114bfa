"""Mixing sources to target weights with hash-threshold histograms.

Every document gets a fixed pseudo-random 60-bit position.  A source takes
the documents whose position lies below its threshold, and the threshold is
found without sorting: word totals are summed per source and 4,096 position
buckets, the bucket in which the budget runs out is cut into 4,096 finer
ones, and so on until that bucket holds a single position.  Thresholds are
nested: a larger budget keeps every document that a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import WORD
from tillroll.operators.ordering import with_row_index
from tillroll.sources.workspace import new_run_dir

#: Each level splits a bucket by so many more bits of the position.
LEVEL_BITS, LEVELS = 12, 5


def source_targets(
    sources: DataFrame, weights: Sequence[float], share: float, most_repeats: float
) -> DataFrame:
    """Words to take from each source: ``sources`` (source, source_size) plus ``target``.

    Sources in code-point order (null last) take the weights in turn and
    share ``share`` times all words in proportion to them.  A target stops at
    ``most_repeats`` times its source's size; the excess is shared again
    among the others until no target is above that.
    """
    if share > most_repeats:
        raise ValueError("the sources cannot give more than most_repeats times their size")
    ranked = with_row_index(sources, "position", [F.asc_nulls_last("source")], start=0)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.withColumn("weight", F.get(cycle, (F.col("position") % len(weights)).cast("int")))
    limit = F.col("source_size") * F.lit(float(most_repeats))

    total = float(weighted.agg(F.sum("source_size")).first()[0] or 0) * share
    rate = 0.0
    while total:
        at_limit = F.col("weight") * rate >= limit
        row = weighted.agg(
            F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0.0)).alias("fixed"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("open"),
        ).first()
        if row["open"] is None:
            break
        raised = (total - row["fixed"]) / row["open"]
        if raised <= rate * (1 + 1e-12):
            break
        rate = raised
    return weighted.select("source", "source_size", F.least(F.col("weight") * F.lit(rate), limit).alias("target"))


def _bucket(level: int) -> Column:
    """The position's leading bits down to ``level``."""
    return F.shiftright("place", LEVEL_BITS * (LEVELS - 1 - level))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: whole ``copies`` of everything, and the place below which one more is taken."""
    spark = sized.sparkSession
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    open_ = targets.withColumn("copies", whole.cast("int")).select(
        "source",
        "copies",
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("left_over"),
        F.lit(0).cast("bigint").alias("cut"),
    )
    run = new_run_dir(spark, "mix_thresholds")
    for level in range(LEVELS):
        last = level == LEVELS - 1
        within = sized.alias("d").join(
            open_.alias("s"),
            F.expr("d.source <=> s.source") & (_bucket(level - 1) == F.col("s.cut") if level else F.lit(True)),
        )
        sums = within.groupBy(F.col("d.source").alias("source"), _bucket(level).alias("bucket")).agg(
            F.sum("size").alias("words")
        )
        up_to = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        running = sums.withColumn("up_to", F.sum("words").over(up_to))
        # The first bucket that reaches past the budget; none if all of it fits.
        reached = (
            running.alias("b")
            .join(open_.alias("s"), F.expr("b.source <=> s.source AND b.up_to > s.left_over"))
            .groupBy(F.col("s.source").alias("source"))
            .agg(
                F.min("b.bucket").alias("bucket"),
                F.min_by(F.col("b.up_to") - F.col("b.words"), F.col("b.bucket")).alias("below"),
                F.min_by("b.words", "b.bucket").alias("words"),
            )
        )
        # At the end, the boundary position itself goes in if that ends nearer to the budget.
        nearer = F.when(F.lit(last) & (F.col("r.words") < 2 * (F.col("s.left_over") - F.col("r.below"))), 1).otherwise(0)
        past_all = F.shiftleft(F.col("s.cut") + 1, LEVEL_BITS) if level else F.lit(1 << LEVEL_BITS)
        open_ = open_.alias("s").join(reached.alias("r"), F.expr("s.source <=> r.source"), "left").select(
            "s.source",
            "s.copies",
            F.coalesce(F.col("s.left_over") - F.col("r.below"), F.lit(0.0)).alias("left_over"),
            F.coalesce(F.col("r.bucket") + nearer, past_all).cast("bigint").alias("cut"),
        )
        open_.write.parquet(f"{run}/level={level}")
        open_ = spark.read.parquet(f"{run}/level={level}")
    return open_


def _place(key: str, text: str) -> Column:
    """A document's pseudo-random position, from its key and whole text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.shiftrightunsigned(F.xxhash64(F.col(key), whole), 64 - LEVEL_BITS * LEVELS)


def _sizes_and_plan(
    docs: DataFrame, weights: Sequence[float], share: float, most_repeats: float, key: str, text: str, source: str
) -> tuple[DataFrame, DataFrame]:
    """Each document's size and place, and each source's target, copies and cut."""
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("bigint")
    run = new_run_dir(spark, "mix_sizes")
    docs.select(
        F.col(key).alias("doc_id"), F.col(source).alias("source"), size.alias("size"), _place(key, text).alias("place")
    ).write.parquet(run)
    sized = spark.read.parquet(run)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most_repeats)
    plan = targets.alias("t").join(_thresholds(sized, targets).alias("c"), F.expr("t.source <=> c.source"))
    return sized, plan.select("t.source", "t.source_size", "t.target", "c.copies", "c.cut")


_REPEATS = "CAST(p.copies + IF(d.place < p.cut, 1, 0) AS INT)"


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: float = 2,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, repeats and taken words.

    ``repeats`` says how often the mix takes the document (0 leaves it out).
    A source ends within half a document of its target.  Null and blank texts
    have size 0; a null source is a source of its own; rows that repeat both
    key and text share a position, so they are taken or left together.  An
    empty table gives no rows; other columns are ignored.
    """
    sized, plan = _sizes_and_plan(docs, weights, share, most_repeats, key, text, source)
    return (
        sized.alias("d")
        .join(plan.alias("p"), F.expr("d.source <=> p.source"))
        .select("d.doc_id", "d.size", "p.source_size", "p.target", F.expr(_REPEATS).alias("repeats"))
        .withColumn("taken", F.col("size") * F.col("repeats"))
    )


def apply_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: float = 2,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The rows the mix takes, each as often as :func:`mix_sources` repeats it, with the same columns."""
    _, plan = _sizes_and_plan(docs, weights, share, most_repeats, key, text, source)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), _place(key, text).alias("place"))
    return (
        rows.alias("d")
        .join(plan.alias("p"), F.expr("d.source <=> p.source"))
        .select("d.row", F.expr(_REPEATS).alias("repeats"))
        .where("repeats > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
        .select("row.*")
    )
