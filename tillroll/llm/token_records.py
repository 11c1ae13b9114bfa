"""Token sequences as length-delimited binary records with a separate offset index.

A record holds one document's token ids:

    length of the payload          8 bytes, little-endian
    masked CRC-32 of the length    4 bytes
    payload                        1 byte for the width of an id (2 or 4), then the ids
    masked CRC-32 of the payload   4 bytes

Checksums are masked (rotated, plus a constant) because a checksum over data
that itself holds plain checksums detects less.  The index names each
record's file, offset and length, so that training can read in any order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.files import FolderReader, by_file, new_file

#: Distinct pieces whose ids a worker keeps, twice: the current generation and the one before.
CACHED_PIECES = 500_000
#: Texts encoded at once.
ENCODED_ROWS = 5000
#: Marks that often follow a word.
_MARKS = b".,:;!?*$%&#"


class WordEncoder:
    """Encodes texts word by word, and each distinct word only once while it is in use.

    Right for tokenizers that drop white space and never join what it
    separates, such as BPE with word ends.  If the tokenizer ignores case, or
    cuts between a word and the marks after it, words that differ only in
    these are encoded once too.  Words of Latin letters go straight to the
    tokenizer's model if its earlier steps spell each letter by itself.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        normal = self.tokenizer.normalizer
        self.folds = normal is not None and normal.normalize_str("AZ") == "az"
        self.spelling = self._letters()
        self.letters = frozenset(map(chr, self.spelling))
        ends = {"a", *self.letters}
        self.cuts = all(len(self._spelled(letter + chr(mark))) == 2 for letter in ends for mark in _MARKS)
        self.accented = frozenset(letter.encode() for letter in self.letters if self.cuts and not letter.isascii())
        self.model = self.tokenizer.model
        self.now: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def _spelled(self, text: str) -> list[str]:
        """What the tokenizer's model gets to see of a text."""
        normal, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = text if normal is None else normal.normalize_str(text)
        return [text] if cutter is None else [piece for piece, _ in cutter.pre_tokenize_str(text)]

    def _letters(self) -> dict[int, str]:
        """How the model gets to see each Latin letter; empty if that depends on the letters around it."""
        alone = {letter: self._spelled(letter) for letter in map(chr, range(0x250)) if letter.isalpha()}
        single = {letter: pieces[0] for letter, pieces in alone.items() if len(pieces) == 1}
        added = self.tokenizer.get_added_tokens_decoder().values()
        if self._spelled("".join(single)) != ["".join(single.values())] or any(t.content.isalpha() for t in added):
            return {}
        return {ord(letter): piece for letter, piece in single.items()}

    def _folded(self, texts: pa.Array) -> pa.Array:
        """Texts in small letters, where case makes no difference."""
        if not self.folds:
            return texts
        # Special tokens are matched in their own case, and an accent on its own may join a small letter only.
        raw = texts.cast(pa.binary())
        exact = reduce(pc.or_, (pc.match_substring(raw, part) for part in (b"<|", b"\xcc", b"\xcd")))
        return pc.if_else(exact, texts, pc.ascii_lower(texts))

    def _cut(self, word: bytes) -> tuple[bytes, bytes]:
        """The word and the marks after it, if they are encoded apart."""
        stem = word.rstrip(_MARKS) if self.cuts else word
        return (stem, word[len(stem) :]) if stem[-1:].isalpha() or stem[-2:] in self.accented else (word, b"")

    def _learn(self, pieces: set[bytes]) -> None:
        """Make sure that ``now`` has the ids of all pieces."""
        if len(self.now) > CACHED_PIECES:
            self.now, self.before = {b"": b""}, self.now
        new, width = [], self.width
        for piece in pieces:
            if piece in self.now:
                continue
            ids = self.before.get(piece)
            if ids is None:
                text = piece.decode()
                if not self.letters.issuperset(text):
                    new.append(text)
                    continue
                tokens = self.model.tokenize(text.translate(self.spelling))
                ids = b"".join([token.id.to_bytes(width, "little") for token in tokens])
            self.now[piece] = ids
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        for text, found in zip(new, encoded, strict=True):
            self.now[text.encode()] = b"".join([i.to_bytes(width, "little") for i in found.ids])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text, little-endian, ``width`` bytes each; none for null."""
        split = pc.ascii_split_whitespace(self._folded(pc.fill_null(texts, "")))
        words = split.flatten().dictionary_encode()
        cut = [self._cut(word) for word in words.dictionary.cast(pa.binary()).to_pylist()]
        self._learn({piece for pair in cut for piece in pair})
        known = pa.array([self.now[stem] + self.now[marks] for stem, marks in cut], pa.large_binary())
        ids = known.take(words.indices)
        ends = np.concatenate(([0], np.cumsum(np.asarray(pc.binary_length(ids)))))
        ends = ends[np.concatenate(([0], np.cumsum(np.asarray(pc.list_value_length(split)))))].tolist()
        together = memoryview(ids.buffers()[2] or b"")
        for first, end in pairwise(ends):
            yield bytes(together[first:end])

    def forget(self) -> None:
        """Drop the ids of all pieces; the tokenizer stays ready."""
        self.now, self.before = {}, {}
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """The worker's encoder.  It outlives the task, which therefore forgets what it learnt."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer)


def masked_checksum(data: bytes) -> bytes:
    """CRC-32, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def frame(payload: bytes) -> bytes:
    """A record of the payload."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, masked_checksum(length), payload, masked_checksum(payload)))


def unframe(record: bytes) -> bytes:
    """The payload of a record; raises if a length or checksum is wrong."""
    length, payload = record[:8], record[12:-4]
    if record[8:12] != masked_checksum(length) or struct.unpack("<Q", length)[0] != len(payload):
        raise ValueError("the record's length is damaged")
    if record[-4:] != masked_checksum(payload):
        raise ValueError("the record's payload is damaged")
    return payload


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every whole text, write the records under ``folder`` and return their index.

    Documents stand in ascending order of ``key`` (null first; equal keys in a
    fixed order by text), and ``end_id`` closes each one, so null and empty
    texts hold that id alone.  Index columns: doc_id, start (ids of all
    documents before it), n_tokens, file, offset, length.  It is also stored
    as Parquet under ``<folder>/index``.  An empty table gives an empty index.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    records = f"{folder}/records"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        head, end = bytes([encoder.width]), end_id.to_bytes(encoder.width, "little")
        name, out, offset, before = "", None, 0, 0
        for batch in batches:
            if out is None:
                name, out = new_file(records, ".records")
            for first in range(0, batch.num_rows, ENCODED_ROWS):
                part = batch.slice(first, ENCODED_ROWS)
                rows = []
                for ids in encoder.encode(part.column(1)):
                    record = frame(head + ids + end)
                    out.write(record)
                    n_tokens = len(ids) // encoder.width + 1
                    rows.append((before, n_tokens, offset, len(record)))
                    offset, before = offset + len(record), before + n_tokens
                columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
                files = pa.array([name] * len(rows), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *columns[:2], files, *columns[2:]],
                    names=["doc_id", "start", "n_tokens", "file", "offset", "length"],
                )
        encoder.forget()
        if out is not None:
            out.close()

    kind = docs.schema[key].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, n_tokens bigint, file string, offset bigint, length bigint"
    tie = F.xxhash64(F.col(text))
    ordered = docs.select(F.col(key), F.col(text)).repartitionByRange(F.col(key), tie).sortWithinPartitions(F.col(key), tie)
    ordered.mapInArrow(encode, schema).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")

    # One row per file: names sort as the documents do.
    offsets, total = [], 0
    for row in sorted(parts.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect()):
        offsets.append((row["file"], total))
        total += row["n"]
    firsts = F.broadcast(spark.createDataFrame(offsets, "file string, ids_before bigint"))
    index = parts.join(firsts, "file").select(
        "doc_id", (F.col("start") + F.col("ids_before")).alias("start"), "n_tokens", "file", "offset", "length"
    )
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """The records that ``index`` names (all by default): doc_id, start and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers.  The index may
    be filtered or shuffled.  A damaged record stops the read.
    """
    index = spark.read.parquet(f"{folder}/index") if index is None else index

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FolderReader(f"{folder}/records")
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = []
                for name, offset, length in zip(*(part.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
                    payload = unframe(reader.piece(name, offset, length))
                    ids.append(np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"]
                )

    kind = index.schema["doc_id"].dataType.simpleString()
    return by_file(index.select("doc_id", "start", "file", "offset", "length")).mapInArrow(
        read, f"doc_id {kind}, start bigint, ids binary"
    )
