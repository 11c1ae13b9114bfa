"""Operators that read one text at a time, against brute force and made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import decontamination, license_scan, near_duplicates, quality_rules, secret_scan, source_mix
from tillroll.llm.alignment import edits_within
from tillroll.llm.words import WORD, word_hashes

ODD = [None, "", " \n\t ", "word", "a b c d e", "é\xa0ü  x\x0by", "İstanbul token=abcdef1", "x" * 50_000 + " y" * 3_000]


def test_words_match_the_pattern():
    texts = ODD + ["  two  words\r\n", "one"]
    hashes, offsets = word_hashes(pa.array(texts))
    found = [re.findall(WORD, t or "") for t in texts]
    assert np.diff(offsets).tolist() == [len(f) for f in found]
    flat = [w for f in found for w in f]
    assert len({*zip(flat, hashes.tolist(), strict=True)}) == len(set(flat)) == len(set(hashes.tolist()))


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_banded_distance_equals_full_table():
    draw = random.Random(5)
    for _ in range(3000):
        a = [draw.randrange(3) for _ in range(draw.randint(0, 12))]
        b = [x for x in a if draw.random() < 0.8] + [draw.randrange(3) for _ in range(draw.randint(0, 3))]
        most, distance = draw.randint(0, 6), plain_distance(a, b)
        assert edits_within(a, b, most) == (distance if distance <= most else None)


def checked_token(prefix: str, body: str) -> str:
    """A made-up token whose last six characters are the right checksum."""
    value, suffix = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        suffix = secret_scan._BASE62[digit] + suffix
    return prefix + body + suffix


def test_secrets_equal_full_search_and_checksums_decide():
    # All credentials here are made up for the test.
    good = checked_token("ghp_", "abcdefghijklmnopqrstuvwxyz0123")
    bad = good[:-1] + ("a" if good[-1] != "a" else "b")
    raw = bytes.fromhex("0488ade4") + bytes(range(74))
    value = int.from_bytes(raw + hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4], "big")
    wallet = ""
    while value:
        value, digit = divmod(value, 58)
        wallet = secret_scan._BASE58[digit] + wallet
    assert [k for k, _, _ in secret_scan.find_secrets(f"x {good} y {bad} {wallet}")] == ["github", "wallet"]

    draw = random.Random(1)
    parts = ["password", "PassWord", "secret", "token", "api_key", "apikey", "AKIA", "akia", "=", ":", " ", '"', "ab12", "0f" * 13, "XYZ9" * 5, "é", "İ", "ſecret", "\n", "-"]
    patterns = {k.name: k for k in secret_scan.KINDS if k.name in secret_scan.BASE_KINDS}
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        want = sorted(
            (m.start(), m.end(), name)
            for name, kind in patterns.items()
            for m in kind.pattern.finditer(text)
            if len(m[kind.group]) >= kind.least
        )
        assert sorted((s, e, k) for k, s, e in secret_scan.find_secrets(text)) == want
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("") == []


def test_statistics_equal_plain_counts():
    draw = random.Random(2)
    texts = ODD + ["\n".join(" ".join(draw.choices("ab#!", k=draw.randint(0, 9))) for _ in range(6)) for _ in range(200)]
    found = quality_rules.text_statistics(pa.array(texts))
    for place, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)} if len(runs) < 500 else None
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        assert found["n_words"][place].as_py() == len(words)
        assert found["word_chars"][place].as_py() == sum(map(len, words))
        assert found["n_dup_lines"][place].as_py() == len(lines) - len(set(lines))
        if covered is not None:
            assert found["n_repeat_words"][place].as_py() == len(covered)


def test_votes_outweigh_one_failed_rule():
    patterns = {(1, 1, 1, 1): 800, (2, 1, 1, 1): 60, (2, 2, 2, 0): 100, (2, 2, 0, 0): 40}
    model = quality_rules.fit_votes(patterns)
    assert model.posterior((2, 1, 1, 1)) > 0.5 > model.posterior((2, 2, 0, 0)) > model.posterior((2, 2, 2, 0))
    assert quality_rules.fit_votes({}).posterior(()) == pytest.approx(quality_rules.START_PRIOR)


def test_quality_agrees_with_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_rules.judge_quality(quality_rules.measure_texts(docs)).join(labels.withColumnRenamed("quality", "label"), "doc_id")
    agree = judged.where("cast(kept AS int) = label").count()
    assert agree >= 0.95 * judged.count()


def test_notices_equal_full_search():
    index = license_scan.NoticeIndex(license_scan.NOTICES)
    phrases = [(n, license_scan.notice_words(t.encode())) for n, (_, t) in enumerate(license_scan.NOTICES) if index.sizes[n] <= 4]
    vocabulary = sorted({w for _, p in phrases for w in p}) + [b"the", b"software", b"zzz"]
    draw = random.Random(3)
    for _ in range(2000):
        words = draw.choices(vocabulary, k=draw.randint(0, 20))
        want = sorted((i, i + len(p), n) for n, p in phrases for i in range(len(words)) if words[i : i + len(p)] == p)
        found = [f for f in license_scan.find_notices(index, words) if index.sizes[f[0]] <= 4]
        assert [(a, b, n) for n, a, b, _ in found] == want


def test_long_notice_is_found_despite_changes():
    index = license_scan.NoticeIndex(license_scan.NOTICES)
    notice = license_scan.notice_words(license_scan.NOTICES[4][1].encode())
    changed = [b"made", b"up", *notice[:20], b"other", *notice[21:60], *notice[63:], b"end"]
    (number, start, end, cover), = [f for f in license_scan.find_notices(index, changed) if index.sizes[f[0]] > 4]
    assert (index.labels[number], start, end) == ("mit", 2, len(changed) - 1) and 0.9 < cover < 1
    assert not license_scan.find_notices(index, notice[:20])


def test_masks_hit_every_overlap_with_two_replaced_words():
    item = [f"w{i}" for i in range(13)]
    index = decontamination.BenchmarkIndex([(7, " ".join(item))])
    texts = []
    for a in range(13):
        for b in range(a, 13):
            texts.append("x y " + " ".join("other" if i in (a, b) else w.upper() + "," for i, w in enumerate(item)) + " z")
    words, offsets = decontamination.plain_words(pa.array(texts))
    assert set(index.hits(words, offsets)[:, 0].tolist()) == set(range(len(texts)))


def test_benchmark_in_blocks_and_short_items(spark, monkeypatch):
    long = [f"b{i}" for i in range(40)]
    items = [(1, " ".join(long)), (2, "five words make this item"), (3, "lone"), (4, ""), (5, " ".join(long[20:]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [
        (1, "Here five words make this item whole."), (1, "Here five words make this item whole."), (1, "x " + " ".join(long)),
        (2, "five words make this thing"), (3, None), (4, "a lone word"), (5, ""), (None, " ".join(long[:15])),
    ]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    results = []
    for words in (decontamination.BLOCK_WORDS, 10):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", words)
        rows = decontamination.find_benchmark_passages(docs, benchmark).collect()
        results.append(sorted((str(r.doc_id), [tuple(o) for o in r.overlaps]) for r in rows))
        assert sorted(r.doc_id for r in decontamination.drop_benchmark_passages(docs, benchmark).collect()) == [2, 3, 5]
    assert results[0] == results[1] == [
        ("1", [(1, 1, 41, 40), (5, 21, 41, 20)]), ("1", [(2, 1, 6, 5)]), ("4", [(3, 1, 2, 1)]), ("None", [(1, 0, 15, 15)]),
    ]


def test_benchmark_passages(spark):
    item = " ".join(f"w{i}" for i in range(20))
    replaced = item.replace("w5 ", "other ").replace("w14 ", "other ")
    docs = spark.createDataFrame(
        [(1, f"before {item} after"), (2, f"a b {replaced}"), (3, " ".join(f"w{i}" for i in range(10))), (4, None), (5, ""), (1, item)],
        "doc_id bigint, text string",
    )
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "short"), (9, item)], "item_id bigint, text string")
    found = {(r.doc_id, *map(tuple, r.overlaps)) for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert found == {(1, (9, 1, 21, 20)), (2, (9, 2, 22, 18)), (1, (9, 0, 20, 20))}
    kept = decontamination.drop_benchmark_passages(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_short_passages_with_replaced_words_are_found(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(13, 21)}
    # Made-up copies: every way to replace two words of 13 or 14, or three of 15 to 20.
    copies = [
        (n, " ".join("other" if i in replaced else word for i, word in enumerate(words)))
        for n, words in items.items()
        for replaced in combinations(range(n), 2 if n < 15 else 3)
    ]
    docs = spark.createDataFrame([(i, f"before {text} after") for i, (_, text) in enumerate(copies)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id bigint, text string")
    found = {r.doc_id: [o.item_id for o in r.overlaps] for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert found == {i: [n] for i, (n, _) in enumerate(copies)}


def test_longest_stretch_equals_full_search():
    draw = np.random.default_rng(5)
    for _ in range(300):
        agree = draw.random(draw.integers(1, 40)) < 0.7
        ends = [(a, b) for a in range(len(agree)) for b in range(a + 1, len(agree) + 1) if 5 * agree[a:b].sum() >= 4 * (b - a)]
        start, end = decontamination.longest_stretch(agree)
        assert end - start == max((b - a for a, b in ends), default=0)
        assert start == end or (start, end) in ends


def test_filtering_stages_keep_columns_of_any_name_and_measure_once(spark):
    rows = [(i, " ".join(f"Word{(i * 7 + n * n) % 300} here." for n in range(60)), "s", i) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, `x.y` int")
    good = quality_rules.keep_good(docs)
    assert good._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    for kept in (good, near_duplicates.keep_one_of_each(docs), source_mix.apply_mix(docs)):
        assert kept.columns == docs.columns and kept.count() > 0
