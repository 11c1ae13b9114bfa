"""Drawing documents that resemble a target collection.

Texts are described by hashed runs of one and two words.  How much more common
a hash bucket is in the target than in the corpus is its gain, and a document's
weight is the mean gain of its features.  The weights are exact integers: both
a document's bucket counts and the gains are cut into bit planes, and the sum of
count times gain is a sum of powers of two times the bits that planes share.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.license_scan import notice_words
from tillroll.operators.ordering import with_row_index

BUCKETS = 10_000
#: A plane's bits, filled up to whole 64-bit words.
_PLANE = -(-BUCKETS // 64) * 64
#: Documents whose planes are built together.
_SLICE = 200


def word_features(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one or two consecutive words."""
    words = notice_words(text or b"")
    pairs = map(b" ".join, zip(words, words[1:]))
    hashes = [*map(zlib.crc32, words), *map(zlib.crc32, pairs)]
    return len(words), np.array(hashes, np.uint32) % BUCKETS


def count_buckets(texts: DataFrame) -> list[int]:
    """Features in each bucket over all rows of ``texts``, whose only column is the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                total += np.bincount(word_features(text.as_py())[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counts = [0] * BUCKETS
    for row in texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: Sequence[int], target: Sequence[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to each count."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return [
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
        for s, t in zip(corpus, target, strict=True)
    ]


def _plane(places: np.ndarray, rows: int) -> np.ndarray:
    """Rows of ``_PLANE`` bits as 64-bit words, set at ``places``."""
    bits = np.zeros(rows * _PLANE, bool)
    bits[places] = True
    return np.packbits(bits).view(np.uint64).reshape(rows, -1)


class GainPlanes:
    """Gains as bit planes, positive and negative ones apart."""

    def __init__(self, gains: Sequence[int]) -> None:
        gains = np.asarray(gains, np.int64)
        self.signed = [
            (sign << bit, _plane(np.flatnonzero((sign * gains > 0) & (np.abs(gains) >> bit & 1)), 1))
            for sign in (1, -1)
            for bit in range(int(np.abs(gains).max(initial=0)).bit_length())
        ]

    def totals(self, documents: Sequence[np.ndarray]) -> np.ndarray:
        """The sum of gains over the buckets of each document, repeats counted."""
        owners = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        places, counts = np.unique(owners * _PLANE + np.concatenate([*documents, owners[:0]]), return_counts=True)
        totals = np.zeros(len(documents), np.int64)
        for bit in range(int(counts.max(initial=0)).bit_length()):
            plane = _plane(places[counts >> bit & 1 == 1].astype(np.int64), len(documents))
            for power, gains in self.signed:
                totals += np.bitwise_count(plane & gains).sum(axis=1, dtype=np.int64) * power << bit
        return totals


def weigh_documents(docs: DataFrame, gains: Sequence[int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down, of every document.

    Null and empty texts have no features and weight 0.
    """
    planes = GainPlanes(gains)

    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pa.Array) -> pa.Array:
        columns: list[np.ndarray] = [np.empty((0, 3), np.int64)]
        for first in range(0, len(texts), _SLICE):
            words, features = zip(*(word_features(t.as_py()) for t in texts.slice(first, _SLICE).cast(pa.binary())), strict=True)
            sizes = np.array([len(f) for f in features], np.int64)
            columns.append(np.column_stack([words, sizes, planes.totals(features) // np.maximum(sizes, 1)]))
        found = np.concatenate(columns).T
        return pa.StructArray.from_arrays([pa.array(c) for c in found], names=["n_words", "n_features", "weight"])

    return docs.select(F.col(key).alias("doc_id"), weigh(F.col(text)).alias("found")).select("doc_id", "found.*")


def resample(
    docs: DataFrame, target: DataFrame, folder: str, percent: int = 25, least_words: int = 20, seed: int = 7
) -> DataFrame:
    """Draw ``percent`` of the documents, likelier ones first, without replacement.

    Adding Gumbel noise, taken from a digest of ``seed`` and ``doc_id``, to
    the weights turns a draw in proportion to them into the highest scores.
    Returns every document's doc_id, n_features, weight, score and rank; rank
    is null for those not drawn.  Texts of fewer than ``least_words`` words
    take no part.  Equal scores go to the smaller doc_id, and repeated rows
    take ranks of their own.  Both frames need a ``text`` column, and ``docs`` a doc_id;
    either may be empty.  ``folder`` is a new one on shared storage, where the scores are kept.
    """
    gains = bucket_gains(count_buckets(docs.select("text")), count_buckets(target.select("text")))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    weighed = weigh_documents(docs, gains).withColumn("score", F.col("weight") + noise)
    weighed.write.parquet(f"{folder}/scores")
    scores = docs.sparkSession.read.parquet(f"{folder}/scores")
    able = F.col("n_words") >= least_words
    places = percent * scores.where(able).count() // 100
    ranked = with_row_index(scores.withColumn("able", able), "place", order=[F.desc("able"), F.desc("score"), F.asc("doc_id")])
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= places, F.col("place")).alias("rank")
    )
