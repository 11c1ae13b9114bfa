"""Finding benchmark passages in training texts with spaced seeds.

A spaced seed hashes only some positions of a short stretch of words, so a
stretch with a replaced word at an ignored position still hashes alike.  Where
a text and a benchmark item share a seed hash, the two are compared word by
word at that offset, and the longest stretch in which at least four of five
words agree counts as an overlap.  An item too short for these seeds is hashed
whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.llm.words import in_slices, scatter, word_hashes
from tillroll.sources.workspace import new_run_dir

#: Positions marked 1 are hashed.  Together these masks hit every overlap of 13 words or more in which four of five agree.
MASKS = ("11101011", "110100111", "1000010111")

#: Shortest overlap in words; a shorter benchmark item must occur whole.
LEAST_WORDS = 13
#: A replaced word costs what four agreeing words earn, so a stretch that scores 0 or more agrees in four of five.
REPLACED = -4
#: Benchmark words that tasks hold at once; a larger benchmark is searched in blocks of about this size.
BLOCK_WORDS = 1_000_000
_TABLE_BITS = 22


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and offsets, as ``word_hashes``, without regard to case and punctuation."""
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    return word_hashes(pc.replace_substring_regex(lowered, r"[^\pL\pM\pN\t-\r ]+", ""))


def _seeds(words: np.ndarray, offsets: np.ndarray, masks: tuple[str, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the positions at which it fits into one text, and its hashes there."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    for number, mask in enumerate(masks):
        count = max(0, len(words) - len(mask) + 1)
        hashed = np.full(count, number + 1, np.uint64)
        for place in (i for i, c in enumerate(mask) if c == "1"):
            hashed = scatter(hashed + words[place : place + count])
        fits = np.flatnonzero(np.arange(count) + len(mask) <= ends[:count])
        yield fits, hashed[fits]


class BenchmarkIndex:
    """Seed hashes of a block of benchmark items, sorted for lookup."""

    def __init__(self, items: list[tuple[int, str | None]]) -> None:
        self.keys = [key for key, _ in items]
        self.words, self.offsets = plain_words(pa.array([text for _, text in items], pa.string()))
        lengths = np.diff(self.offsets)
        short = np.unique(lengths[(lengths > 0) & (lengths < min(map(len, MASKS)))])
        self.masks = (*MASKS, *("1" * int(length) for length in short))
        found = list(_seeds(self.words, self.offsets, self.masks))
        # Whole items only, not every few words of the longer ones.
        for number, length in enumerate(short, len(MASKS)):
            places, hashed = found[number]
            whole = lengths[np.searchsorted(self.offsets, places, "right") - 1] == length
            found[number] = places[whole], hashed[whole]
        places = np.concatenate([p for p, _ in found])
        hashed = np.concatenate([h for _, h in found])
        order = np.argsort(hashed, kind="stable")
        self.hashes, self.places = hashed[order], places[order]
        self.filled = np.zeros(1 << _TABLE_BITS, bool)
        self.filled[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashed: np.ndarray) -> np.ndarray:
        return (hashed >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def hits(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Distinct (text, item, offset of the item's first word in all words) where a seed agrees."""
        found = []
        for places, hashed in _seeds(words, offsets, self.masks):
            likely = self.filled[self._slot(hashed)]
            places, hashed = places[likely], hashed[likely]
            low, high = (np.searchsorted(self.hashes, hashed, side) for side in ("left", "right"))
            many = high - low
            at = np.repeat(places, many)
            within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            there = self.places[np.repeat(low, many) + within]
            item = np.searchsorted(self.offsets, there, "right") - 1
            text = np.searchsorted(offsets, at, "right") - 1
            found.append(np.stack([text, item, at - (there - self.offsets[item])], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, texts: pa.Array) -> list[list[dict]]:
        """Each text's overlaps with items: item_id, start and end in the text's words, words that agree."""
        words, offsets = plain_words(texts)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for text, item, begin in self.hits(words, offsets).tolist():
            wanted = self.words[self.offsets[item] : self.offsets[item + 1]]
            first, last = max(begin, offsets[text]), min(begin + len(wanted), offsets[text + 1])
            agree = words[first:last] == wanted[first - begin : last - begin]
            start, end = longest_stretch(agree)
            if end - start >= min(LEAST_WORDS, len(wanted)):
                base = int(first - offsets[text])
                same = int(agree[start:end].sum())
                out[text].append({"item_id": self.keys[item], "start": base + start, "end": base + end, "same": same})
        return out


def longest_stretch(agree: np.ndarray) -> tuple[int, int]:
    """Start and end of the longest stretch in which at least four of five words agree."""
    score = np.concatenate(([0], np.cumsum(np.where(agree, 1, REPLACED))))
    # The highest score from each place on; it never rises, so a search finds the last end worth each start.
    highest = np.maximum.accumulate(score[::-1])[::-1]
    ends = np.searchsorted(-highest, -score, "right") - 1
    start = int(np.argmax(ends - np.arange(len(score))))
    return start, int(ends[start])


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[BenchmarkIndex]:
    """The benchmark in blocks that fit into every task, however large it is."""
    body = F.coalesce(F.col(text), F.lit(""))
    items = benchmark.select(F.col(item).alias("item"), body.alias("body")).distinct()
    size = items.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = 1 + size // (BLOCK_WORDS * 5)
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == number).collect()
        yield BenchmarkIndex([(row["item"], row["body"]) for row in rows])


def _overlaps_with(index: BenchmarkIndex, text: str, key_type: T.DataType) -> Column:
    """Overlaps of a text column with the items of ``index``."""
    span = T.StructType([T.StructField("item_id", key_type)] + [T.StructField(n, T.LongType()) for n in ("start", "end", "same")])
    spans = to_arrow_type(T.ArrayType(span))

    @F.arrow_udf(T.ArrayType(span))
    def overlaps(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: pa.array(index.overlaps(part), spans), texts)

    return overlaps(F.col(text))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Documents that hold benchmark passages: ``doc_id`` and ``overlaps``.

    ``overlaps`` is an array of (item_id, start, end, same): the item, the
    word span in the document (from 0, end exclusive, words without
    punctuation) and how many of its words agree.  Documents without any are
    left out.  Null and empty texts match nothing.  An item under 13 words must
    occur whole, so one of a word or two is found wherever these stand.  Keys may
    repeat; rows that repeat both key and text count once.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "decontamination")
    key_type, parts = benchmark.schema[item].dataType, []
    # One pass over the documents for each block, so that the driver and every task hold one block at a time.
    for index in _blocks(benchmark, item, item_text):
        overlaps = _overlaps_with(index, text, key_type).alias("overlaps")
        found = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("version"), overlaps).where(F.size("overlaps") > 0)
        parts.append(f"{run}/{len(parts)}")
        found.dropDuplicates(["doc_id", "version"]).write.parquet(parts[-1])
    together = F.array_sort(F.flatten(F.collect_list("overlaps"))).alias("overlaps")
    return spark.read.parquet(*parts).groupBy("doc_id", "version").agg(together).drop("version")


def drop_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    Null and empty texts stay, and so do repeated rows.  Nothing goes if the benchmark is empty.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "decontamination")
    for number, index in enumerate(_blocks(benchmark, item, item_text)):
        if number:
            docs.write.parquet(f"{run}/{number}")
            docs = spark.read.parquet(f"{run}/{number}")
        docs = docs.where(F.size(_overlaps_with(index, text, benchmark.schema[item].dataType)) == 0)
    return docs
