"""The order generator: repeatable at any parallelism, and its laws hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import dec, ts
from tillroll import schemas
from tillroll.plans.seed import generate_orders, seed_tables


def _inputs(spark, parts):
    users = spark.createDataFrame([(u, f"user {u}", None, None) for u in range(0, 400, 3)], schemas.USERS)
    products = spark.createDataFrame(
        [(p, f"item {p}", "Electronics", dec(1000 + p) if p % 11 else None) for p in range(50)], schemas.PRODUCTS
    )
    orders = spark.createDataFrame([(90, 3, ts("2025-06-01 10:00:00"), "Completed", dec(5), ts("2025-06-01 10:00:00"))],
                                   schemas.STORE_ORDERS)
    return users.repartition(parts), products.repartition(parts), orders


def test_same_rows_at_any_parallelism(spark):
    runs = []
    for parts in (1, 7):
        users, products, orders = _inputs(spark, parts)
        o, lines = generate_orders(users, products, orders, n_orders=200, seed=5, as_of="2025-06-01 00:00:00")
        runs.append((sorted(tuple(r) for r in o.collect()), sorted(tuple(r) for r in lines.collect())))
    assert runs[0] == runs[1]


def test_generated_orders_obey_their_rules(spark):
    users, products, orders = _inputs(spark, 4)
    o, lines = generate_orders(users, products, orders, n_orders=300, seed=1, as_of="2025-06-01 00:00:00")
    rows = o.collect()
    line_rows = lines.collect()
    assert sorted(r.order_id for r in rows) == list(range(91, 391))
    assert {r.user_id for r in rows} <= set(range(0, 400, 3))
    assert {r.status for r in rows} == {"Completed", "Pending", "Cancelled"}
    assert all(ts("2024-06-01 00:00:00") <= r.order_date <= ts("2025-06-01 00:00:00") for r in rows)
    assert all(1 <= r.line_count <= 5 for r in rows)
    assert all(1 <= r.quantity <= 3 for r in line_rows)
    by_order = {}
    for r in line_rows:
        by_order.setdefault(r.order_id, []).append(r.price_at_purchase)
    for r in rows:
        subs = by_order[r.order_id]
        assert len(subs) == r.line_count
        assert r.total_amount == (None if None in subs else sum(subs))


def test_no_orders_without_users(spark):
    users, products, orders = _inputs(spark, 2)
    o, _ = generate_orders(users.limit(0), products, orders, n_orders=20, seed=1, as_of="2025-06-01 00:00:00")
    assert o.count() == 0


def test_seeding_appends_then_fills_totals(spark, tmp_path):
    users, products, orders = _inputs(spark, 2)
    src = tmp_path / "src"
    for name, df in (("users", users), ("products", products), ("store_orders", orders)):
        df.write.parquet(str(src / f"{name}.parquet"))
    # The orders table is also the source, as in production.
    target = str(src / "store_orders.parquet")
    before = {r.order_id: r for r in spark.read.parquet(target).collect()}
    out = seed_tables(spark, str(src), target, str(tmp_path / "items"), n_orders=50, seed=3,
                      as_of="2025-06-01 00:00:00")
    items = spark.read.parquet(str(tmp_path / "items"))
    sums = {r.order_id: r.s for r in items.groupBy("order_id").agg(F.sum("price_at_purchase").alias("s")).collect()}
    nulls = {r.order_id for r in items.where("price_at_purchase IS NULL").select("order_id").distinct().collect()}
    rows = out.collect()
    assert len(rows) == 50
    for r in rows:
        assert r.total_amount == (None if r.order_id in nulls else sums[r.order_id])
    after = {r.order_id: r for r in spark.read.parquet(target).collect()}
    assert len(after) == len(before) + 50 and all(after[k] == row for k, row in before.items())
