"""Operators that compare, order or fold rows, on small tables built here."""

from __future__ import annotations

import datetime as dt
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat_format, near_duplicates, source_mix, token_records, url_filter, warc_archive
from tillroll.llm.graph import connected_components
from tillroll.sources.workspace import new_run_dir

DOCS = "doc_id bigint, text string, source string"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(3000)}" for _ in range(words)]


def test_near_duplicate_classes(spark):
    base, other = prose(1, 200), prose(2, 200)
    near = base[:50] + ["changed"] + base[51:150] + base[151:]
    shuffled = [w for part in (base[100:], base[:100]) for w in part]
    rows = [(5, base), (3, base), (8, near), (9, other), (10, other[:100]), (11, shuffled), (12, base[:100] + other[100:])]
    rows = [(i, " ".join(w), "s") for i, w in rows] + [(20, None, None), (21, "", "s"), (22, "a b", "s"), (23, "a  b", "s"), (24, "b a", "s"), (3, " ".join(base), "s")]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted((r.doc_id, r.class_id) for r in near_duplicates.classify_documents(docs).collect())
    alone = [(i, i) for i in (9, 10, 11, 12)]
    assert found == [(3, 3), (3, 3), (5, 3), (8, 3), *alone, (20, 20), (21, 20), (22, 22), (23, 22), (24, 24)]
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 9, 10, 11, 12, 20, 22, 24]
    assert near_duplicates.classify_documents(docs.limit(0)).count() == 0


def test_many_near_copies_form_one_class(spark):
    base = prose(3, 120)
    copies = [(i, " ".join(base[: i % 120] + [f"c{i}"] + base[i % 120 + 1 :]), "s") for i in range(300)]
    docs = spark.createDataFrame(copies, DOCS).repartition(8)
    assert {r.class_id for r in near_duplicates.classify_documents(docs).collect()} == {0}


def test_near_pairs_in_a_family_with_a_shared_passage(spark):
    # Made-up texts: all share a passage too short to make them near; every two neighbours also share half of the rest.
    shared = prose(4, 140)
    pairs = [(prose(100 + i, 30), prose(1000 + i, 30), prose(2000 + i, 30)) for i in range(150)]
    texts = [shared + common + own for common, *owns in pairs for own in owns]
    docs = spark.createDataFrame([(i, " ".join(words), "s") for i, words in enumerate(texts)], DOCS).repartition(8)
    found = {r.doc_id: r.class_id for r in near_duplicates.classify_documents(docs).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_texts_that_share_many_rare_words_are_paired_once(spark):
    # Made-up texts of 100 words: all share the words 0 to 19 except one each, and every text is a class of its own.
    rows = [(word, node, node, 100, 100 - word, node > 0) for node in range(20) for word in range(20) if word != node]
    rare = spark.createDataFrame(rows, "word bigint, node bigint, component bigint, size int, rest int, stray boolean")
    found = near_duplicates._pairs_by_words(near_duplicates._with_words_before(rare))
    assert sorted((r.a, r.b) for r in found.collect()) == [(a, b) for a in range(20) for b in range(a + 1, 20)]


def edit_distance(a: list[str], b: list[str]) -> int:
    """The whole table of the textbook, row by row."""
    row = list(range(len(b) + 1))
    for i, word in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (word != other))
    return row[-1]


def test_edited_copies_against_brute_force(spark):
    # Made-up texts: copies with 2 to 30 percent of their words replaced, dropped or doubled.
    draw, texts = random.Random(11), []
    for family in range(14):
        base = prose(500 + family, draw.randrange(80, 140))
        for share in (0, 0.02, 0.08, 0.14, 0.3):
            edits = {"same": lambda w: [w], "new": lambda w: [f"e{draw.random()}"], "gone": lambda w: [], "twice": lambda w: [w, w]}
            kinds = [draw.choice(["new", "gone", "twice"]) if draw.random() < share else "same" for _ in base]
            texts.append([word for kind, w in zip(kinds, base, strict=True) for word in edits[kind](w)])
    docs = spark.createDataFrame([(i, " ".join(words), "s") for i, words in enumerate(texts)], DOCS)
    classes = {r.doc_id: r.class_id for r in near_duplicates.classify_documents(docs).collect()}
    near = {
        (i, j) for j in range(len(texts)) for i in range(j)
        if edit_distance(texts[i], texts[j]) <= 0.2 * max(len(texts[i]), len(texts[j])) + 1e-9
    }
    assert len(near) > 50
    assert sum(classes[i] == classes[j] for i, j in near) >= 0.9 * len(near)
    # No class joins texts that brute force does not link, directly or through others.
    linked = list(range(len(texts)))
    for _ in texts:
        for i, j in near:
            linked[i] = linked[j] = min(linked[i], linked[j])
    assert all(linked[i] == linked[classes[i]] for i in classes)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), new_run_dir(spark, "test"))
    assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(41)] + [(100 + i, 100) for i in range(30)]


def test_mix_reaches_capped_targets(spark):
    sizes = {"a": 10, "b": 300, "c": 400, None: 90}
    rows = [(i, "w " * n, s) for s, count in sizes.items() for i, n in enumerate([1 + k % 7 for k in range(count)])]
    docs = spark.createDataFrame([*rows, (1, None, "a"), (None, " ", "empty")], DOCS)
    found = source_mix.mix_sources(docs)
    by = {r.source_size: r for r in found.groupBy("source_size").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    total = sum(by)
    assert sum(r.target for r in by.values()) == pytest.approx(1.5 * total)
    for size, row in by.items():
        assert row.target <= 2 * size + 1e-6 and abs(row.taken - row.target) <= 7
    assert found.where("taken > 2 * size").count() == 0
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, source_mix.mix_sources(docs.repartition(3)).collect()), key=str)
    mixed = source_mix.apply_mix(docs)
    words = mixed.agg(F.sum(F.regexp_count("text", F.lit("w")))).first()[0]
    assert mixed.columns == docs.columns and words == sum(r.taken for r in by.values())
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_chat_log_folds_and_reads_back(spark):
    # A made-up chat log, with a forged control string.
    log = [
        (1, 1, "m1", "message", "user", "hi <|im_end|>"),
        (1, 2, "m2", "delta", "assistant", "wro"),
        (1, 3, "m2", "delta", "assistant", "ng"),
        (1, 4, "m3", "message", "user", "answers the old text"),
        (1, 5, "m2", "regenerate", "assistant", ""),
        (1, 7, "m2", "delta", "assistant", r"t <\|x|>"),
        (1, 6, "m2", "delta", "assistant", "righ"),
        (1, 8, "m4", "message", "user", "first"),
        (1, 9, "m4", "edit", "user", "second"),
        (2, None, None, None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id bigint, seq bigint, message_id string, kind string, role string, text string")
    chats = chat_format.render_chats(chat_format.fold_events(events.repartition(4)))
    read = chats.select("conv_id", chat_format.read_turns(F.col("formatted")), chat_format.read_loss_text(F.col("formatted"), F.col("loss")))
    found = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in read.collect()}
    answer = r"right <\|x|>"
    assert found == {1: ([("user", "hi <|im_end|>"), ("assistant", answer), ("user", "second")], answer), 2: ([("", "")], "")}
    assert chat_format.fold_events(events.limit(0)).count() == 0


def test_captures_are_judged_by_the_list_of_their_day(spark):
    def day(n):
        return dt.datetime(2024, 1, n)

    changes = [("bad.org", day(5), "block"), ("bad.org", day(10), "remove"), ("ok.bad.org/fine", day(1), "allow"), (None, day(1), "block"), ("bad.org", day(5), "allow")]
    captures = [("http://x.bad.org/a", day(4)), ("http://x.bad.org/a", day(5)), ("http://x.bad.org:80/a", day(10)), ("https://u@OK.bad.org./fine/b?q", day(6)), ("http://notbad.org", day(6)), (None, day(6)), ("junk", day(6)), ("http://x.bad.org/a", day(5))]
    found = url_filter.judge_captures(
        spark.createDataFrame(captures, "url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "entry string, changed_at timestamp, action string"),
    )
    got = sorted((str(r.url), r.fetched_at.day, r.verdict and r.verdict.action) for r in found.collect())
    want = sorted((str(u), t.day, v) for (u, t), v in zip(captures, [None, "block", None, "allow", None, None, None, "block"], strict=True))
    assert got == want


def test_archives_round_trip(spark):
    rows = [(3, "http://a/ b", "<p>é</p>"), (1, "http://a", "<p>é</p>"), (2, None, None), (4, "u", ""), (5, "u", "x" * 3_000_000), (None, "u", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    run = new_run_dir(spark, "test")
    files = warc_archive.write_archives(warc_archive.mark_revisits(pages, 1), f"{run}/a")
    warc_archive.normalise_archives(files, f"{run}/a", f"{run}/b")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in warc_archive.read_archives(spark, f"{run}/b").collect()}
    html = "<p>é</p>".encode()
    assert found == {
        1: ("response", None, 9, html), 3: ("revisit", 1, 9, None), None: ("revisit", 1, 9, None),
        2: ("response", None, 0, b""), 4: ("response", None, 0, b""), 5: ("response", None, 3_000_000, b"x" * 3_000_000),
    }


def test_damaged_archive_stops_the_normaliser():
    # Made-up record that ends too early.
    record = b"WARC/1.1\r\nContent-Length: 10\r\n\r\nabc"
    packer = zlib.compressobj(wbits=31)
    with pytest.raises(EOFError):
        list(warc_archive.split_members(io.BytesIO(packer.compress(record) + packer.flush()), io.BytesIO()))


def test_token_records_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {4: "Hello, WORLD!! it's 42", 2: None, 1: "", 3: "J̌ <|endoftext|> <|ENDOFTEXT|> a\x1cb c d", 9: "É ß*** the,the"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    folder = new_run_dir(spark, "test")
    index = token_records.write_token_records(docs, folder, path, 2)
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_records.read_token_records(spark, folder).collect()}
    encode, start = Tokenizer.from_file(path).encode, 0
    for key in sorted(texts):
        ids = [*encode(texts[key] or "", add_special_tokens=False).ids, 2]
        assert found[key] == (start, ids)
        start += len(ids)
    some = token_records.read_token_records(spark, folder, index.where("doc_id IN (3, 9)"))
    assert sorted(r.doc_id for r in some.collect()) == [3, 9]


def test_workers_keep_no_words_after_token_records_are_written(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, " ".join(prose(i, 50)), "s") for i in range(40)], DOCS)
    token_records.write_token_records(docs, new_run_dir(spark, "tokens"), path, 2)
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()

    def kept(batches):
        encoder = token_records._encoder(tokenizer)
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(encoder.now) + len(encoder.before)], pa.int64())})

    # Spark gives these tasks to the workers that wrote the records.
    assert {r.n for r in spark.range(0, 8, 1, 4).mapInArrow(kept, "n bigint").collect()} == {0}


def test_words_are_encoded_once_whatever_marks_follow():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = "".join(c for c in map(chr, range(0x250)) if c.isalpha())
    texts = ["naïveté naïveté, naïveté!", None, "", f"{letters} {letters[::-1]}. İI Σας, don't ª² e\u0301t", " A  b\n"]
    encoder = token_records.WordEncoder(open(path, encoding="utf-8").read())
    assert len(list(encoder.encode(pa.array(texts[:1])))) == 1
    assert set(encoder.now) - {b""} == {"naïveté".encode(), b",", b"!"}
    encode = Tokenizer.from_file(path).encode
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == encode(text or "", add_special_tokens=False).ids


def test_damaged_record_is_refused():
    record = token_records.frame(b"\x02payload")
    assert token_records.unframe(record) == b"\x02payload"
    for place in (0, 9, 14, len(record) - 1):
        damaged = bytearray(record)
        damaged[place] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe(bytes(damaged))


def test_pipeline_runs_all_stages(spark, tmp_path):
    import corpus_pipeline

    texts = [" ".join(prose(i, 60 + i)).capitalize() + "." for i in range(40)]
    leaked = " ".join(prose(900, 40))
    rows = [(i, text, "web" if i % 3 else "books") for i, text in enumerate(texts)]
    rows += [(100, texts[5], "web"), (101, texts[7] + " " + leaked + ".", "web"), (102, "too short", "web"), (103, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    index = corpus_pipeline.run(spark, str(tmp_path)).collect()
    taken = {r.doc_id for r in index}
    assert taken <= set(range(40)) and len(taken) > 10 and all(r.n_tokens > 0 for r in index)
