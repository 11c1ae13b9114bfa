"""Operators checked against brute-force versions on small rows built here."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tillroll.operators.joins import anti_join_unique, hot_keys, lookup_join
from tillroll.operators.merge import assign_new_keys, update_by_key
from tillroll.operators.ordering import ntile_of, running_sum, with_row_index
from tillroll.plans.approx import heavy_hitters
from tillroll.plans.baskets import top_pairs


def _skewed_facts(spark, n=3000):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        # A third of all rows share key 1; some keys have no dimension row; some are null.
        key = 1 if i % 3 == 0 else (None if i % 97 == 0 else rng.randint(2, 60))
        rows.append((i, key))
    return spark.createDataFrame(rows, "fact_id long, k long")


def test_hot_keys_finds_the_hot_key(spark):
    hot = {r.k: r["__buckets"] for r in hot_keys(_skewed_facts(spark), "k", 0.05)}
    assert set(hot) == {1} and hot[1] >= 6


def test_lookup_join_equals_plain_join(spark):
    facts = _skewed_facts(spark)
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 50)], "k long, name string")
    for how in ("inner", "left"):
        want = Counter(tuple(r) for r in facts.join(dim, "k", how).select("fact_id", "k", "name").collect())
        got = Counter(
            tuple(r) for r in lookup_join(facts, dim, "k", how, hot_share=0.01).select("fact_id", "k", "name").collect()
        )
        assert got == want


def test_anti_join_keeps_missing_and_null_keys(spark):
    facts = _skewed_facts(spark)
    dim = spark.createDataFrame([(k,) for k in range(1, 50)], "k long")
    got = sorted(r.fact_id for r in anti_join_unique(facts, dim, "k").collect())
    want = sorted(r.fact_id for r in facts.collect() if r.k is None or r.k >= 50)
    assert got == want


def test_row_index_is_dense_and_ordered(spark):
    vals = [(i, (i * 7919) % 1000) for i in range(500)]
    df = spark.createDataFrame(vals, "id long, v long").repartition(5)
    out = with_row_index(df, "pos", order=[F.col("v").asc(), F.col("id").asc()], partitions=4).collect()
    expected = {row[0]: p + 1 for p, row in enumerate(sorted(vals, key=lambda r: (r[1], r[0])))}
    assert {r.id: r.pos for r in out} == expected
    unordered = with_row_index(df, "pos", start=10).collect()
    assert sorted(r.pos for r in unordered) == list(range(10, 510))


def test_running_sum_matches_prefix_sums(spark):
    vals = [(i, random.Random(i).randint(-5, 50)) for i in range(300)]
    df = spark.createDataFrame(vals, "day long, v long").repartition(3)
    out = {r.day: r.run for r in running_sum(df, "v", "run", order=[F.col("day").asc()], partitions=5).collect()}
    acc = 0
    for day, v in vals:
        acc += v
        assert out[day] == acc


def test_ntile_matches_sql_rule(spark):
    for count in (1, 4, 5, 7, 23):
        df = spark.range(1, count + 1).select(F.col("id").alias("pos"))
        got = [r.t for r in df.select(ntile_of(F.col("pos"), F.lit(count), 5).alias("t")).orderBy("pos").collect()]
        base, extra = divmod(count, 5)
        want = []
        for g in range(1, 6):
            want += [g] * (base + (1 if g <= extra else 0))
        assert got == want


def test_new_keys_are_dense_above_the_maximum(spark):
    current = spark.createDataFrame([(5,), (42,), (7,)], "order_id long")
    rows = spark.createDataFrame([(9, "a"), (9, "a"), (13, None)], "order_id long, note string")
    out = assign_new_keys(rows, current, "order_id", source_key="source_order_id").collect()
    assert sorted(r.order_id for r in out) == [43, 44, 45]
    assert sorted(r.source_order_id for r in out) == [9, 9, 13]


def test_update_by_key_writes_nulls_and_never_inserts(spark):
    target = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "k long, v long")
    changes = spark.createDataFrame([(2, None), (9, 90)], "k long, v long")
    got = sorted(tuple(r) for r in update_by_key(target, changes, "k", ["v"]).collect())
    assert got == [(1, 10), (2, None), (3, 30)]


def test_heavy_hitters_match_exact_shares(spark):
    rng = random.Random(3)
    ids = [1] * 400 + [2] * 15 + [3] * 9 + [rng.randint(100, 5000) for _ in range(576)]
    rng.shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "product_id long").repartition(6)
    got = {r.product_id: r.share for r in heavy_hitters(df).collect()}
    counts = Counter(ids)
    want = {k: v / len(ids) for k, v in counts.items() if v / len(ids) >= 0.01}
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_top_pairs_match_brute_force(spark):
    rng = random.Random(11)
    baskets = {o: {rng.choice([1, 1, 2, 3, 4, 5, 6, 7, 8, 9]) for _ in range(rng.randint(1, 5))} for o in range(400)}
    rows = [(o, p) for o, ps in baskets.items() for p in ps]
    df = spark.createDataFrame(rows, "order_id long, product_id long")
    pairs = Counter(pair for ps in baskets.values() for pair in combinations(sorted(ps), 2))
    want = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = [(r.product_a, r.product_b, r.orders) for r in top_pairs(df, n=5, seed_products=3).orderBy("rank").collect()]
    assert got == [(a, b, n) for (a, b), n in want]


def test_lookup_join_salts_without_randomness(spark):
    facts = _skewed_facts(spark)
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 50)], "k long, name string")
    plan = lookup_join(facts, dim, "k", hot_share=0.01)._jdf.queryExecution().optimizedPlan().toString()
    assert "rand(" not in plan and "xxhash64" in plan


def test_pairs_within_splits_a_giant_group_exactly(spark):
    from tillroll.operators.joins import pairs_within

    # One giant basket holding most rows, and small ones.
    rows = [(0, p) for p in range(120)] + [(o, p) for o in range(1, 40) for p in (o % 7, o % 5 + 10, 3)]
    rows = sorted(set(rows))
    df = spark.createDataFrame(rows, "order_id long, product_id long")
    got = Counter(tuple(r) for r in pairs_within(df, "order_id", "product_id", cell_items=20).collect())
    baskets = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p)
    want = Counter((o, a, b) for o, ps in baskets.items() for a, b in combinations(sorted(ps), 2))
    assert got == want


def test_only_groups_across_partitions_reach_the_offsets(spark):
    from pyspark.sql import types as T

    from tillroll.operators.ordering import _layout, _offsets, with_row_index

    rows = [(u, i) for u in range(500) for i in range(3)] + [(1000, i) for i in range(900)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "u long, i long")
    laid = _layout(df, [F.col("u"), F.col("i")], 6)
    assert _offsets(laid, F.lit(1), "u", T.LongType()).count() <= 12
    got = with_row_index(df, "n", order=[F.col("i").asc()], partitions=6, within="u", count_name="of").collect()
    sizes = Counter(u for u, _ in rows)
    assert all(r.of == sizes[r.u] for r in got if r.u is not None)
    assert Counter((r.u, r.n) for r in got if r.u is not None) == Counter((u, i + 1) for u, i in rows if u is not None)
