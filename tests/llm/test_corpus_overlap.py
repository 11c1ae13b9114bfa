"""Filter overlaps, repeated passages and drawn samples, each against a plain version over small tables built here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tillroll.llm import filter_audit, importance_resampling, repeated_passages, suffix_array
from tillroll.sources.workspace import new_run_dir

# Made up for these tests; the last columns only have names that could clash.
DOCS = "doc_id bigint, text string, source string, hash string, part string, `x.y` int"


def documents(spark, rows):
    return spark.createDataFrame([(*row, "h", "p", 1) for row in rows], DOCS)


def sentences(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["sun", "Moon", "tide", "größe", "ember", "lake"]) + str(draw.randrange(90)) for _ in range(words))


ODD = [
    (1, sentences(1, 260), "web"),
    (2, sentences(1, 260), "web"),
    (3, "same same " * 150, "web"),
    (4, "ALL CAPS $5", None),
    (5, "", ""),
    (6, None, "news"),
    (7, "ALL CAPS $5", "news"),
    (7, "ALL CAPS $5", "news"),
    (8, sentences(2, 240) + " 100%", "news"),
    (None, sentences(1, 260), "web"),
]


def failed(doc_id, text, rows) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
    }
    return {name for name, fails in found.items() if fails}


def test_filter_overlaps_match_running_every_order(spark):
    labels = [(1, 1, 0), (2, 1, 1), (2, 0, 0), (4, 0, 1), (7, None, 1), (99, 1, 1), (None, 1, 1)]
    counts = filter_audit.count_failures(documents(spark, ODD), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_orders(counts).collect()}
    want, removals = {}, Counter()
    for doc_id, text, source in ODD:
        fails = failed(doc_id, text or "", ODD)
        good, toxic = doc_id in (1, 2), doc_id in (2, 4, 7)
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                row = want.setdefault((source or "", order, step), Counter())
                row["removed"] += name in fails and not gone
                row["redundant"] += name in fails and gone
                row["unique"] += fails == {name}
                row["good"] += name in fails and not gone and good
                row["toxic"] += name in fails and not gone and toxic
                removals[source or "", name] += name in fails and not gone
                gone = gone or name in fails
                row["kept"] += not gone
    measures = ("kept", "removed", "redundant", "unique", "good", "toxic")
    assert found == {k: (*(row[m] for m in measures), removals[k[0], k[1][k[2] - 1]]) for k, row in want.items()}


def test_copies_of_a_very_common_text_are_all_found(spark):
    rows = [(i, "one text" if i % 3 else f"text {i}", "s") for i in range(3000)]
    texts = documents(spark, rows).selectExpr("doc_id", "text", "xxhash64(text) AS hash")
    assert filter_audit.later_copies(texts).count() == 1999
    empty = filter_audit.count_failures(documents(spark, []), spark.createDataFrame([], "doc_id bigint, quality int, toxic int"))
    assert filter_audit.audit_orders(empty).count() == 0


@pytest.mark.parametrize("alphabet", [b"ab", bytes(range(256)), b"\0"])
def test_suffixes_are_sorted_and_their_prefixes_measured(alphabet):
    data = bytes(random.Random(3).choices(alphabet, k=400)) * 2
    array, starts = np.frombuffer(data, np.uint8), np.array([0, 130, 131, 500])
    text = [int(np.searchsorted(starts, i, side="right")) for i in range(len(data))]
    rest = [data[i : [130, 131, 500, 800][text[i] - 1]] for i in range(len(data))]
    order = suffix_array.suffix_order(array, starts)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: (rest[i], text[i]))
    shared = suffix_array.common_prefixes(array, order, starts, 30)
    for a, b, length in zip(order, order[1:], shared[1:], strict=False):
        assert length == min(30, len(os.path.commonprefix([rest[a], rest[b]])))


def without_repeats(rows, size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    first: dict[bytes, int] = {}
    for doc_id, text in sorted(t for t in texts if t[0] is not None):
        for at in range(len(text) - size + 1):
            first.setdefault(text[at : at + size], doc_id)
    out = []
    for doc_id, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - size + 1) if doc_id is not None else ():
            if first[text[at : at + size]] < doc_id:
                gone[at : at + size] = [True] * size
        spans = [[m.start(), m.end()] for m in re.finditer("x+", "".join("x" if g else "." for g in gone))]
        out.append((doc_id, len(text), spans, bytes(c for c, g in zip(text, gone, strict=True) if not g)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("most_segments", [repeated_passages.MOST_SEGMENTS, 1])
def test_repeated_passages_match_comparing_all_strings(spark, most_segments):
    draw = random.Random(5)
    passages = [sentences(100 + i, 25) for i in range(4)]
    rows = [*ODD, (20, "=" * 3000, "s"), (21, "=" * 120 + "end", "s"), (22, "\0" * 70 + "a", "s"), (23, "b" + "\0" * 71, "s")]
    for i in range(60):
        copied = draw.choice(passages)
        cut = draw.randrange(len(copied) // 2)
        rows.append((100 + i * 7 % 60, sentences(i, draw.randrange(30)) + copied[cut : cut + draw.randrange(40, 150)] + sentences(-i, 9), "s"))
    docs = documents(spark, rows).repartition(5)
    for size in (50, 24):
        left = repeated_passages.remove_repeats(docs, new_run_dir(spark, "test"), size, most_segments=most_segments)
        found = [(r.doc_id, r.n_bytes, [list(s) for s in r.spans], bytes(r.kept)) for r in left.collect()]
        assert sorted(found, key=repr) == without_repeats(rows, size)
    assert repeated_passages.remove_repeats(docs.limit(0), new_run_dir(spark, "test")).count() == 0


def test_later_shards_find_what_earlier_ones_hold():
    texts = [sentences(i % 3, 12).encode()[i:] for i in range(12)]
    earlier = suffix_array.EarlierStrings(20)
    apart = []
    for i, text in enumerate(texts):
        apart += [(i, int(at)) for at in suffix_array.repeated_windows([text], np.array([i]), 20, earlier)[1]]
    piece, at = suffix_array.repeated_windows(texts, np.arange(12), 20, suffix_array.EarlierStrings(20))
    assert apart == list(zip(piece.tolist(), at.tolist(), strict=True)) and len(apart) > 100


def test_sample_matches_plain_arithmetic(spark):
    rows = [*ODD, *((50 + i, sentences(i % 30, 5 + i), "s") for i in range(60))]
    rows = [row for row in rows if row[0] is not None]
    target = [(sentences(7, 80),), (None,), ("",)]
    drawn = importance_resampling.resample(documents(spark, rows), spark.createDataFrame(target, "text string"), new_run_dir(spark, "test"))

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    corpus, wanted = (Counter(b for row in table for b in features(row[column])[1]) for table, column in ((rows, 1), (target, 0)))
    size, wanted_size = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    found, able = [], []
    for doc_id, text, _ in rows:
        words, buckets = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * wanted_size))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        found.append((doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))))
        able += [found[-1]] if words >= 20 else []
    able.sort(key=lambda row: (-row[3], row[0]))
    # Repeated rows are equal in all but rank, so ranks are compared in order.
    ranked = sorted((r for r in drawn.collect() if r["rank"]), key=lambda r: r["rank"])
    assert [tuple(r)[:4] for r in ranked] == able[: 25 * len(able) // 100]
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert sorted(tuple(r)[:4] for r in drawn.collect()) == sorted(found)


def test_sample_of_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "text string")
    assert importance_resampling.resample(documents(spark, []), none, new_run_dir(spark, "test")).count() == 0
    assert importance_resampling.resample(documents(spark, ODD), none, new_run_dir(spark, "test")).count() == len(ODD)


def test_weights_by_bit_planes_equal_sums_of_gains():
    draw = np.random.default_rng(1)
    gains = draw.integers(-9000, 9000, importance_resampling.BUCKETS)
    documents = [draw.integers(0, 50 if i % 2 else importance_resampling.BUCKETS, i * i) for i in range(40)]
    assert importance_resampling.GainPlanes(gains).totals(documents).tolist() == [int(gains[d].sum()) for d in documents]
