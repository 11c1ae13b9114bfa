"""Streaming reports: restart from saved progress without losing or double-counting rows."""

from __future__ import annotations

from collections import Counter

from tests.conftest import dec, ts
from tests.retail_fixtures import write_golden_sources
from tillroll import schemas
from tillroll.plans.daily_report import REPORT_COLUMNS, completed_lines, daily_report
from tillroll.plans.transactions import category_sales, daily_totals
from tillroll.sources.tables import RetailSources
from tillroll.streaming.reports import (
    CATEGORY_SALES,
    DAILY_TOTALS,
    read_published,
    start_category_sales_stream,
    start_daily_sales_summary_stream,
    start_transactions_daily_stream,
)


def _rows(n, day0=1, late_every=9):
    out = []
    for i in range(n):
        day = day0 + i // 20
        if i % late_every == 0 and day > 3:
            day -= 3  # a late row, three days older than its neighbours
        out.append((i, "Mouse" if i % 2 else "Laptop", "Electronics" if i % 3 else None, i % 5, 1000 + i,
                    ts(f"2024-03-{day:02d} 10:00:00")))
    return out


def _land(spark, rows, folder, parts):
    size = (len(rows) + parts - 1) // parts
    for k in range(parts):
        chunk = rows[k * size:(k + 1) * size]
        spark.createDataFrame(chunk, schemas.TRANSACTIONS).coalesce(1).write.mode("append").parquet(folder)


def test_category_stream_restarts_without_double_counting(spark, tmp_path):
    rows = _rows(200)
    landing, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    _land(spark, rows[:100], landing, 3)
    start_category_sales_stream(spark, landing, ckpt, out).awaitTermination()
    _land(spark, rows[100:], landing, 3)
    start_category_sales_stream(spark, landing, ckpt, out).awaitTermination()
    want = Counter(tuple(r) for r in category_sales(spark.createDataFrame(rows, schemas.TRANSACTIONS)).collect())
    got = Counter(tuple(r) for r in read_published(spark, out, CATEGORY_SALES).collect())
    assert got == want


def test_daily_stream_counts_late_rows_across_restarts(spark, tmp_path):
    rows = _rows(300)
    landing, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    _land(spark, rows[:150], landing, 4)
    start_transactions_daily_stream(spark, landing, ckpt, out).awaitTermination()
    _land(spark, rows[150:], landing, 4)
    start_transactions_daily_stream(spark, landing, ckpt, out).awaitTermination()
    want = sorted(tuple(r) for r in daily_totals(spark.createDataFrame(rows, schemas.TRANSACTIONS)).collect())
    assert sorted(tuple(r) for r in read_published(spark, out, DAILY_TOTALS).collect()) == want


def test_daily_sales_stream_equals_batch_report(spark, tmp_path):
    src = write_golden_sources(spark, str(tmp_path / "golden"))
    s = RetailSources(spark, src)
    landing = str(tmp_path / "orders_in")
    orders = s.store_orders.orderBy("order_id").collect()
    # Arrival order is not date order: the earliest-dated orders come last.
    for chunk in (orders[6:], orders[3:6], orders[:3]):
        spark.createDataFrame(chunk, schemas.STORE_ORDERS).coalesce(1).write.mode("append").parquet(landing)
    args = (spark, landing, s.order_items, s.products, str(tmp_path / "state"), str(tmp_path / "ckpt"),
            str(tmp_path / "report"))
    start_daily_sales_summary_stream(*args).awaitTermination()
    # An order arriving again (a changed row) replaces its earlier version.
    changed = [(2, 1, ts("2024-01-01 23:59:59"), "Completed", dec(40), ts("2024-03-01 00:00:00"))]
    spark.createDataFrame(changed, schemas.STORE_ORDERS).write.mode("append").parquet(landing)
    start_daily_sales_summary_stream(*args).awaitTermination()
    got = sorted(tuple(r) for r in read_published(spark, str(tmp_path / "report"), schemas.DAILY_SALES_SUMMARY).collect())
    orders_now = s.store_orders.where("order_id <> 2").unionByName(spark.createDataFrame(changed, schemas.STORE_ORDERS))
    want = sorted(tuple(r) for r in daily_report(completed_lines(orders_now, s.order_items, s.products)).collect())
    assert got == want


def test_moved_orders_follow_their_latest_version(spark, tmp_path):
    landing, report = str(tmp_path / "in"), str(tmp_path / "report")
    items = spark.createDataFrame([(1, 7, 1, dec(100)), (2, 7, 1, dec(400)), (3, 7, 1, dec(5))], schemas.ORDER_ITEMS)
    products = spark.createDataFrame([(7, "Mouse", "Electronics", dec(100))], schemas.PRODUCTS)

    def arrive(*orders):
        spark.createDataFrame([(i, 1, ts(day), status, dec(total), ts(at)) for i, day, status, total, at in orders],
                              schemas.STORE_ORDERS).coalesce(1).write.mode("append").parquet(landing)
        start_daily_sales_summary_stream(
            spark, landing, items, products, str(tmp_path / "state"), str(tmp_path / "ckpt"), report
        ).awaitTermination()
        return sorted(tuple(r) for r in read_published(spark, report, schemas.DAILY_SALES_SUMMARY).collect())

    may, june = ts("2024-05-03 00:00:00").date(), ts("2024-06-03 00:00:00").date()
    arrive((1, "2024-05-03 10:00:00", "Completed", 100, "2024-05-03 11:00:00"),
           (2, "2024-05-03 10:00:00", "Completed", 400, "2024-05-03 11:00:00"))
    # Order 1 moves to June; then its old day is touched again by order 3.
    arrive((1, "2024-06-03 10:00:00", "Completed", 100, "2024-06-03 11:00:00"))
    got = arrive((3, "2024-05-03 12:00:00", "Completed", 5, "2024-06-04 11:00:00"))
    assert got == [(may, dec("405.00"), 2, "Electronics"), (june, dec("100.00"), 1, "Electronics")]
    # A day that loses its last completed order loses its row.
    got = arrive((1, "2024-06-03 10:00:00", "Cancelled", 100, "2024-06-05 11:00:00"))
    assert got == [(may, dec("405.00"), 2, "Electronics")]
    assert read_published(spark, str(tmp_path / "none"), schemas.DAILY_SALES_SUMMARY).schema == schemas.DAILY_SALES_SUMMARY
