"""Near-duplicate documents by Order MinHash, verified by alignment.

A text is a sequence of five-word runs, each labelled with how often it has
occurred before.  For each of several hash functions the text keeps its two smallest
labelled runs *in text order* as one sketch entry, so texts share an entry only
if they share content in the same order.  Texts that share an entry are aligned
word by word: they are near if inserting, deleting or replacing at most a fifth
of the longer one's words turns one into the other.  Linked texts, directly or
through others, form a class.

Large groups are searched in two steps.  First every text is compared with the
hub of its largest group: the text that shares the most with others.  Such texts
lie in the middle of a group of variants, where most links are.  Further rounds
take two hubs of different classes from every group, for texts that are not in
their hub's class yet, until a round adds hardly any links.

Then the groups that still hold several classes are searched in full.  Near texts
have four of five words in common, so they share one of the rarest fifth of each.
Only texts that do, and are in different classes, are compared.  A passage that
many texts share is not among their rarest words unless it is most of the text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.alignment import edits_within
from tillroll.llm.graph import connected_components
from tillroll.llm.words import in_slices, scatter, windows, word_hashes
from tillroll.sources.workspace import new_run_dir

RUN_WORDS = 5
SIMILARITY = 0.8
#: The search turns from hubs to whole groups after a round that adds at most this share of all links.
FEW_LINKS = 0.01
#: Of two long texts with a tenth of the words replaced, these entries miss 1 in 100; with 15% replaced, 1 in 8.
ENTRIES, ENTRY_RUNS = 24, 2
#: Alignments start with a band of this many words and widen it while the texts do not fit.
NARROW_BAND = 16
#: Two texts that share one of this many words before a word have been paired by it.
LOOK_BACK = 16
#: Hash values computed at once for a long text.
_BLOCK = 1 << 20


def _occurrences(runs: np.ndarray) -> np.ndarray:
    """How many equal runs stand before each one."""
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    place = np.arange(len(runs))
    out = np.empty(len(runs), np.uint64)
    out[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return out


def _labelled(runs: np.ndarray) -> np.ndarray:
    """Runs told apart by how often they have occurred before."""
    return scatter(runs + scatter(_occurrences(runs) + np.uint64(1)))


def order_sketch(words: np.ndarray) -> np.ndarray:
    """The Order MinHash entries of a text's word hashes; none for a text without words."""
    runs = windows(words, RUN_WORDS)
    if not len(runs):
        return runs
    labelled = _labelled(runs)
    kept = min(ENTRY_RUNS, len(runs))
    seeds = scatter(np.arange(1, ENTRIES + 1, dtype=np.uint64))
    entries = seeds.copy()
    step = max(1, _BLOCK // len(runs))
    for first in range(0, ENTRIES, step):
        hashed = scatter(labelled ^ seeds[first : first + step, None])
        smallest = np.sort(np.argpartition(hashed, kept - 1, axis=1)[:, :kept], axis=1)
        for place in range(kept):
            entries[first : first + step] = scatter(entries[first : first + step] + runs[smallest[:, place]])
    return entries


def sketches_of(texts: pa.Array) -> pa.Array:
    """Number of runs and :func:`order_sketch` of each text."""

    def sketch(part: pa.Array) -> pa.Array:
        words, offsets = word_hashes(part)
        found = [order_sketch(words[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        sizes = np.diff(offsets)
        ends = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
        flat = np.concatenate(found) if found else np.empty(0, np.uint64)
        entries = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))
        n_runs = np.where(sizes > 0, np.maximum(sizes - RUN_WORDS + 1, 1), 0)
        return pa.StructArray.from_arrays([pa.array(n_runs), entries], names=["n_runs", "entries"])

    return in_slices(sketch, texts)


def packed_words(texts: pa.Array) -> pa.Array:
    """Each text's words as 32-bit hashes, one after another."""

    def pack(part: pa.Array) -> pa.Array:
        words, offsets = word_hashes(part)
        short = words.astype("<u4")
        return pa.array([short[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())

    return in_slices(pack, texts)


def _distinct_words(words: np.ndarray) -> np.ndarray:
    """The words of a text in order, repeats told apart."""
    return _labelled(words.astype(np.uint64))


def near_duplicates(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether at most a fifth of the longer text's words must be edited to get the other (word hashes)."""
    longer = max(len(a), len(b))
    most = int((1 - SIMILARITY) * longer + 1e-9)
    # Far cheaper than an alignment, and it never rejects near texts.
    common = len(np.intersect1d(_distinct_words(a), _distinct_words(b), assume_unique=True))
    if common < longer - most:
        return False
    first, second, band = a.tolist(), b.tolist(), min(NARROW_BAND, most)
    while edits_within(first, second, band) is None:
        if band == most:
            return False
        band = min(4 * band, most)
    return True


def are_near(a: pa.Array, b: pa.Array) -> pa.Array:
    """:func:`near_duplicates` of two columns of packed words."""

    def unpack(packed: pa.Array) -> list[np.ndarray]:
        return [np.frombuffer(value.as_buffer(), "<u4") for value in packed]

    return pa.array([near_duplicates(x, y) for x, y in zip(unpack(a), unpack(b), strict=True)], pa.bool_())


def distinct_words(packed: pa.Array) -> pa.Array:
    """The words in packed words, as :func:`near_duplicates` counts them."""
    found = [_distinct_words(np.frombuffer(value.as_buffer(), "<u4")).view(np.int64) for value in packed]
    return pa.array(found, pa.list_(pa.int64()))


def _identity(text: str) -> tuple[Column, Column]:
    """Two hashes that together identify a whole text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.xxhash64(whole).alias("text_a"), F.xxhash64(F.lit(1), whole).alias("text_b")


def _with_components(rows: DataFrame, components: DataFrame | None) -> DataFrame:
    """``rows`` with the component of each node, which is the node itself before it has links."""
    if components is None:
        return rows.withColumn("component", F.col("node"))
    return rows.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _pairs(shared: DataFrame, components: DataFrame | None, number: int) -> DataFrame:
    """(a, b) of texts to compare in this round: every text with the hubs of its groups.

    In the first round that is one hub of the text's largest group.
    """
    rows = _with_components(shared, components)
    # Later rounds draw the hubs of each group anew, with chances that still grow with what a text shares.
    chance = F.pmod(F.xxhash64("node", "entry", F.lit(number)), F.lit(1 << 20)) if number else F.lit(1)
    hub = F.struct((F.col("shares") * chance).alias("rank"), *(F.col(c).alias(f"hub_{c}") for c in ("node", "n_runs")))
    firsts = rows.groupBy("entry", F.col("component").alias("hub_component")).agg(F.max(hub).alias("hub"))
    place = F.row_number().over(Window.partitionBy("entry").orderBy(F.desc("hub")))
    hubs = firsts.withColumn("place", place).where(F.col("place") <= (2 if number else 1))
    hubs = hubs.select("entry", "hub_component", "hub.*")
    # Texts of too different lengths cannot align.
    shorter, longer = F.least("n_runs", "hub_n_runs") + RUN_WORDS, F.greatest("n_runs", "hub_n_runs") + RUN_WORDS
    return (
        (rows if number else rows.where("entry = widest")).join(hubs, "entry")
        .where((F.col("component") != F.col("hub_component")) & (shorter >= SIMILARITY * longer - 1))
        .select(F.least("node", "hub_node").alias("a"), F.greatest("node", "hub_node").alias("b"))
        .distinct()
    )


def _remaining_pairs(
    shared: DataFrame, components: DataFrame | None, words: DataFrame, stored: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """(a, b) of all texts that can still be similar, in groups of several components."""
    rows = _with_components(shared.select("node", "entry"), components)
    # The last round took two hubs, so every two texts of a group of three have been compared.
    mixed = rows.groupBy("entry").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    open_texts = rows.join(mixed.where("n > 3 AND low < high").select("entry"), "entry").select("node", "component").distinct()
    split = F.arrow_udf(distinct_words, "array<bigint>")
    texts = open_texts.join(words, "node").select("node", "component", split("words").alias("list"))
    each = stored("each", texts.select("node", "component", F.size("list").alias("size"), F.explode("list").alias("word")))

    # In order of rarity, "rest" words of the text are left from this one on: no more can be shared if it is the first shared one.
    counts = each.groupBy("word").agg(F.count("*").alias("n"))
    order = Window.partitionBy("node").orderBy("n", "word")
    ranked = each.join(counts, "word").withColumn("rest", F.col("size") - F.row_number().over(order) + 1)
    rare = ranked.where((F.col("n") > 1) & (F.col("rest") >= SIMILARITY * F.col("size") - 1e-6))
    rare = stored("rare", rare.select("word", "node", "component", "size", "rest"))

    # Two texts of different components are not both in the one that most texts with this word belong to.
    held = rare.groupBy("word", "component").agg(F.count("*").alias("n"))
    main = held.groupBy("word").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("components"))
    rare = rare.join(main.where("components > 1").select("word", F.col("main.component").alias("main")), "word")
    rare = rare.withColumn("stray", F.col("component") != F.col("main")).drop("main")
    return _pairs_by_words(stored("candidates", _with_words_before(rare))).distinct()


def _with_words_before(rare: DataFrame) -> DataFrame:
    """``rare`` with the last words that stand before each one in its text's order of rarity."""
    before = Window.partitionBy("node").orderBy(F.desc("rest")).rowsBetween(-LOOK_BACK, -1)
    return rare.withColumn("before", F.collect_list("word").over(before))


def _pairs_by_words(rare: DataFrame) -> DataFrame:
    """(a, b) of texts of different components that share a rare word and can still be similar.

    Variants of one text share long runs of words.  Only the first word of a
    run pairs them, so a pair seldom comes twice.
    """

    def joined(some: DataFrame, others: DataFrame) -> DataFrame:
        return (
            some.alias("s")
            .join(others.alias("o"), F.col("s.word") == F.col("o.word"))
            .where((F.col("s.component") != F.col("o.component")) & (F.struct("s.size", "s.node") < F.struct("o.size", "o.node")))
            .where(F.least("s.rest", "o.rest") >= SIMILARITY * F.col("o.size") - 1e-6)
            .where(~F.arrays_overlap("s.before", "o.before"))
            .select(F.least("s.node", "o.node").alias("a"), F.greatest("s.node", "o.node").alias("b"))
        )

    return joined(rare.where("stray"), rare).unionAll(joined(rare.where("NOT stray"), rare.where("stray")))


def classify_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its text's two hashes and ``class_id``.

    ``class_id`` is the smallest key in the document's class.  Documents with
    equal texts always share a class.  A document without words stands alone
    in its class with those of exactly the same text; null counts as an empty
    text.  Texts under five words are near only to texts of the same words;
    other short ones are found if they share a run of five.
    Keys may repeat.  An empty table gives no rows.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "near_duplicates")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    sketch = F.arrow_udf(sketches_of, "n_runs bigint, entries array<bigint>")
    pack, near = F.arrow_udf(packed_words, "binary"), F.arrow_udf(are_near, "boolean")

    identity = _identity(text)
    sketched = docs.select(F.col(key).alias("doc_id"), *identity, sketch(F.col(text)).alias("sketch"))
    members = stored("members", sketched.select("doc_id", "text_a", "text_b", "sketch.*"))
    texts = members.groupBy("text_a", "text_b").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_runs").alias("n_runs"), F.first("entries").alias("entries")
    )
    texts = stored("texts", texts.withColumn("node", F.monotonically_increasing_id()))

    entries = texts.select("node", "n_runs", F.explode("entries").alias("entry"))
    several = entries.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1")
    grouped = stored("grouped", entries.join(several, "entry"))
    shares = grouped.groupBy("node").agg(F.sum("n").alias("shares"), F.max(F.struct("n", "entry"))["entry"].alias("widest"))
    shared = stored("shared", grouped.drop("n").join(shares, "node"))
    suspects = texts.join(shared.select("node").distinct(), "node").select("node", "doc_id", "text_a", "text_b")
    bodies = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), *identity).alias("d").join(
        suspects.alias("s"), F.expr("d.text_a = s.text_a AND d.text_b = s.text_b AND d.doc_id <=> s.doc_id")
    )
    # A repeated row would give its text twice.
    packed = bodies.select("s.node", pack(F.col("d.text")).alias("words"))
    words = stored("words", packed.dropDuplicates(["node"]))

    tried = components = None
    number, links, last = 0, 0, False
    while True:
        pairs = _remaining_pairs(shared, components, words, stored) if last else _pairs(shared, components, number)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        compared = (
            pairs.join(words.select(F.col("node").alias("a"), F.col("words").alias("words_a")), "a")
            .join(words.select(F.col("node").alias("b"), F.col("words").alias("words_b")), "b")
            .select("a", "b", near("words_a", "words_b").alias("near"))
        )
        compared = stored(f"compared_{number}", compared)
        tried = compared.select("a", "b") if tried is None else tried.unionAll(compared.select("a", "b"))
        found = compared.where("near").select("a", "b")
        new = found.count()
        links += new
        if new:
            # Earlier links are held by the components they made.
            graph = found if components is None else found.unionAll(components.select("node", "component"))
            components = connected_components(graph, f"{run}/components_{number}")
        if last:
            break
        number, last = number + 1, number > 0 and new <= FEW_LINKS * links

    classes = texts.select("text_a", "text_b", "doc_id", "node")
    if components is None:
        classes = classes.withColumn("class_id", F.col("doc_id"))
    else:
        classes = classes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        smallest = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
        classes = classes.join(smallest, "component")
    classes = stored("classes", classes.select("text_a", "text_b", "class_id"))
    return members.select("doc_id", "text_a", "text_b").join(classes, ["text_a", "text_b"]).select(
        "doc_id", "text_a", "text_b", "class_id"
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest key, with all its columns.

    Of rows that repeat both key and text, one stays.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "near_duplicates")
    firsts = (
        classify_documents(docs, key, text)
        .where("doc_id <=> class_id")
        .groupBy("class_id", "text_a", "text_b")
        .agg(F.count("*").alias("n"))
        .groupBy("class_id")
        .agg(F.min(F.struct("text_a", "text_b", "n")).alias("first"))
    )
    firsts.select("class_id", "first.*").write.parquet(f"{run}/firsts")
    firsts = spark.read.parquet(f"{run}/firsts")
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), *_identity(text)).alias("d")

    def chosen(some: DataFrame) -> DataFrame:
        same = F.expr("d.text_a = f.text_a AND d.text_b = f.text_b AND d.id <=> f.class_id")
        return rows.join(some.alias("f"), same).select("d.*")

    kept = chosen(firsts.where("n = 1")).select("row.*")
    repeated = firsts.where("n > 1")
    if repeated.isEmpty():
        return kept
    return kept.unionAll(chosen(repeated).dropDuplicates(["id", "text_a", "text_b"]).select("row.*"))
