"""Removing byte strings that an earlier document holds already.

Comparing every suffix of every text with all others would shuffle many times
the corpus.  So each text is first cut into short segments where its own
content says so: all strings of the searched size whose rarest part (the
smallest hash of a few bytes) is the same stand in one segment.  Equal strings
have the same rarest part, wherever they occur.

* A segment that a smaller document holds in the same form is repeated whole.
* Segments that share only the rarest part are compared by suffix arrays.  They
  are dealt out by that part, so equal strings meet in one task.
* All others are unique, and their text is never sent anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.suffix_array import EarlierStrings, eight_bytes, repeated_windows
from tillroll.llm.words import scatter

#: Bytes of the part whose hash decides where segments are cut.
PART = 20
#: Positions hashed at a time, and bytes of segments that one suffix array covers.
BLOCK, SHARD = 1 << 18, 4 << 20
#: With more different segments than this around one part, their strings are dealt out one by one.
MOST_SEGMENTS = 50_000

_SEGMENTS = "part bigint, form bigint, doc_id bigint, start bigint, end bigint, repeated boolean"


def _segments(data: np.ndarray, ends: np.ndarray, size: int, part: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(part, form, text, start, end) of all segments of the texts that end at ``ends`` in ``data``."""
    step, reach = np.uint64(0x9E3779B97F4A7C15), size - part + 1
    for first in range(0, len(data) - size + 1, BLOCK):
        count = min(BLOCK, len(data) - size + 1 - first)
        words = eight_bytes(data[first : first + count + size - 1])[: count + size - 8]
        hashed = np.zeros(count + reach - 1, np.uint64)
        for offset in (*range(0, part - 8, 8), part - 8):
            hashed = scatter(hashed * step + words[offset : offset + len(hashed)])
        # The smallest hash of each stretch of ``reach`` parts, by doubling.
        least, width = hashed, 1
        while width < reach:
            more = min(width, reach - width)
            least, width = np.minimum(least[:-more], least[more:]), width + more
        here = np.arange(first, first + count)
        text = np.searchsorted(ends, here, side="right")
        cut = np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])))
        runs = np.maximum.accumulate(np.where(cut, here, 0))
        starts = here[cut | ((here - runs) % reach == 0)]
        owner = text[starts - first]
        stops = np.minimum(np.append(starts[1:], first + count), ends[owner] - size + 1)
        whole = stops > starts
        starts, owner, stops = starts[whole], owner[whole], stops[whole] + size - 1
        form = np.zeros(len(starts), np.uint64)
        for offset in range(0, size + reach - 1, 8):
            form = scatter(form * step + words[np.minimum(starts + offset, stops - 8) - first])
        yield least[starts - first].view(np.int64), (form + (stops - starts).astype(np.uint64)).view(np.int64), owner, starts, stops


def find_segments(texts: DataFrame, size: int, part: int = PART) -> DataFrame:
    """Segments of ``texts`` (doc_id, start, text): part, form, doc_id, start, end, repeated.

    Of equal segments within a batch, only those of the smallest document
    stay; the others are known to be repeated and joined into longer spans.
    That keeps a text with very many copies from filling one task.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(2).cast(pa.binary()).to_pylist()]
            ends = np.cumsum([len(text) for text in texts])
            found = list(_segments(np.frombuffer(b"".join(texts), np.uint8), ends, size, part))
            if not found:
                continue
            keys, form, owner, start, end = (np.concatenate(column) for column in zip(*found, strict=True))
            ids = np.asarray(batch.column(0))[owner]
            base = np.asarray(batch.column(1))[owner] - (ends - [len(text) for text in texts])[owner]
            start, end = start + base, end + base
            order = np.lexsort((ids, form, keys))
            same = (keys[order][1:] == keys[order][:-1]) & (form[order][1:] == form[order][:-1])
            heads = np.maximum.accumulate(np.where(np.concatenate(([True], ~same)), np.arange(len(order)), 0))
            repeated = np.zeros(len(order), bool)
            repeated[order] = ids[order] > ids[order][heads]
            once = np.flatnonzero(~repeated)
            again = np.flatnonzero(repeated)
            again = again[np.lexsort((start[again], owner[again]))]
            joins = (owner[again][1:] == owner[again][:-1]) & (start[again][1:] <= end[again][:-1])
            opens = np.concatenate(([True], ~joins)) if len(again) else repeated[:0]
            closes = np.append(opens[1:], True) if len(again) else opens
            spans = again[opens]
            rows = np.concatenate((once, spans))
            yield pa.RecordBatch.from_arrays(
                [
                    # Known repeats need no partner: any key will do, so they are spread.
                    pa.array(np.concatenate((keys[once], scatter((ids[spans] + start[spans]).view(np.uint64)).view(np.int64)))),
                    pa.array(form[rows]),
                    pa.array(ids[rows]),
                    pa.array(start[rows]),
                    pa.array(np.concatenate((end[once], end[again[closes]]))),
                    pa.array(repeated[rows]),
                ],
                names=["part", "form", "doc_id", "start", "end", "repeated"],
            )

    return texts.where("doc_id IS NOT NULL").mapInArrow(find, _SEGMENTS)


def judge_segments(segments: DataFrame) -> DataFrame:
    """Segments that are repeated whole, and those that may hold repeated strings (``around`` > 0).

    ``around`` is the number of segments with the same part.
    """
    alike, near = Window.partitionBy("part", "form"), Window.partitionBy("part")
    judged = (
        segments.repartition("part")
        .withColumn("first", F.min("doc_id").over(alike))
        .withColumn("varied", F.min("form").over(near) != F.max("form").over(near))
        .withColumn("around", F.count("*").over(near))
    )
    repeated = F.col("repeated") | (F.col("doc_id") > F.col("first"))
    return judged.where(repeated | F.col("varied")).select(
        "part", "doc_id", "start", "end", F.when(repeated, 0).otherwise(F.col("around")).alias("around")
    )


def compare_segments(pieces: DataFrame, size: int) -> DataFrame:
    """(doc_id, start, end) of strings in ``pieces`` (part, doc_id, start, text) that a smaller document holds too."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = EarlierStrings(size)
        for batch in batches:
            texts = batch.column(3).to_pylist()
            shards = np.cumsum([len(text) for text in texts]) // SHARD
            for shard in np.unique(shards):
                rows = np.flatnonzero(shards == shard)
                documents, starts = (np.asarray(batch.column(c))[rows] for c in (1, 2))
                piece, offset = repeated_windows([texts[row] for row in rows], documents, size, earlier)
                if not len(piece):
                    continue
                opens = np.concatenate(([True], (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1)))
                closes = np.append(opens[1:], True)
                begin, end = starts[piece[opens]] + offset[opens], starts[piece[closes]] + offset[closes] + size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(documents[piece[opens]]), pa.array(begin), pa.array(end)], names=["doc_id", "start", "end"]
                )

    dealt = pieces.select("part", "doc_id", "start", "text").repartition("part").sortWithinPartitions("doc_id", "start")
    return dealt.mapInArrow(compare, "doc_id bigint, start bigint, end bigint")


def _cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each text's spans."""
    return pa.array(
        [[text[s["start"] : s["end"]] for s in found] for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True)],
        pa.list_(pa.binary()),
    )


def _take_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text's spans, joined where they touch, and the bytes outside them."""
    joined, kept = [], []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        runs: list[dict[str, int]] = []
        for start, end in sorted((s["start"], s["end"]) for s in found or ()):
            if runs and start <= runs[-1]["end"]:
                runs[-1]["end"] = max(end, runs[-1]["end"])
            else:
                runs.append({"start": start, "end": end})
        edges = [0, *(edge for run in runs for edge in (run["start"], run["end"])), len(text)]
        joined.append(runs)
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.StructArray.from_arrays([pa.array(joined, pa.list_(span)), pa.array(kept, pa.binary())], names=["spans", "kept"])


def remove_repeats(
    docs: DataFrame, folder: str, size: int = 50, key: str = "doc_id", text: str = "text", most_segments: int = MOST_SEGMENTS
) -> DataFrame:
    """Take out every byte that is part of a ``size``-byte string which a smaller document holds too.

    One row per document: ``doc_id``, ``n_bytes``, ``spans`` (start and end of
    the longest runs removed, in bytes of the UTF-8 text) and ``kept``, the
    remaining bytes, which may begin or end inside a character.  The input is
    judged as it is, not as what is left.  Null texts count as empty.  Rows
    without a doc_id are returned whole, and repeated rows are no copies of each other; a
    doc_id must not name different texts.  Other columns are ignored.
    ``folder`` is a new one on shared storage, for the segments found.
    """
    if size < PART:
        raise ValueError(f"repeated strings must have at least {PART} bytes")
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    found = find_segments(texts.select("doc_id", F.lit(0).cast("bigint").alias("start"), "text"), size)
    judged = judge_segments(found)
    judged.write.parquet(f"{folder}/segments")
    judged = spark.read.parquet(f"{folder}/segments")

    # A key that is never null lets both joins with the texts use one shuffle of them.
    texts = texts.withColumn("id", F.coalesce("doc_id", F.lit(-(1 << 63))))
    unsure = judged.where("around > 0").groupBy(F.coalesce("doc_id", F.lit(0)).alias("id"))
    unsure = unsure.agg(F.collect_set(F.struct("start", "end", "part", "around")).alias("asked"))
    cut_out = F.arrow_udf(_cut_out, "array<binary>")
    pieces = texts.join(unsure, "id").select("doc_id", "asked", cut_out("text", "asked").alias("text"))
    pieces = pieces.select("doc_id", F.explode(F.arrays_zip("asked", "text")).alias("p"))
    pieces = pieces.select("doc_id", "p.asked.*", "p.text")
    pieces.write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    span = ["doc_id", "start", "end"]
    spans = judged.where("around = 0").select(*span).unionAll(
        compare_segments(pieces.where(F.col("around") <= most_segments), size).select(*span)
    )
    common = pieces.where(F.col("around") > most_segments)
    if not common.isEmpty():
        # Each string is a segment of its own, so no task receives all that surrounds a common part.
        strings = judge_segments(find_segments(common.select("doc_id", "start", "text"), size, part=size))
        spans = spans.unionAll(strings.where("around = 0").select(*span))
    spans = spans.groupBy(F.coalesce("doc_id", F.lit(0)).alias("id")).agg(F.collect_set(F.struct("start", "end")).alias("found"))
    take_out = F.arrow_udf(_take_out, "spans array<struct<start: bigint, end: bigint>>, kept binary")
    return (
        texts.join(spans, "id", "left")
        .select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), take_out("text", "found").alias("left"))
        .select("doc_id", "n_bytes", "left.*")
    )
