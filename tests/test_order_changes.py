"""Orders from the change feed: late, repeated and removed versions, worked out by hand."""

from __future__ import annotations

import re

import pytest

from tests.conftest import d, dec, ts
from tests.retail_fixtures import write_golden_sources
from tillroll import schemas
from tillroll.sources.tables import RetailSources
from tillroll.streaming.order_changes import order_differences, start_order_change_stream
from tillroll.streaming.reports import read_published

JAN = "2024-01-{:02d} {}:00"


def _change(change_id, kind, order_id, day=None, status=None, amount=None, at=(1, "12:00")):
    placed = ts(JAN.format(day, "10:00")) if day else None
    return (change_id, kind, order_id, 7 if day else None, placed, status, dec(amount) if amount is not None else None, ts(JAN.format(*at)))


# Order 1 is completed on its second version, moved to another day, and that version arrives last.
# Order 2 is removed, and an older version arrives after the removal.
# Order 3 is removed and comes back with a null amount.  Order 4 completes after its first report.
CHANGES = [
    _change(1, "insert", 1, 1, "Pending", 0, (1, "10:00")),
    _change(2, "update", 1, 1, "Completed", 230, (1, "11:00")),
    _change(5, "delete", 2, at=(3, "09:00")),
    _change(4, "update", 2, 1, "Completed", 20, (2, "05:59")),
    _change(4, "update", 2, 1, "Completed", 20, (2, "05:59")),
    _change(6, "insert", 3, 2, "Completed", 120, (2, "12:00")),
    _change(7, "delete", 3, at=(2, "13:00")),
    _change(8, "update", 3, 2, "Completed", None, (2, "14:00")),
    _change(9, "insert", 4, 3, "Pending", 20, (3, "12:00")),
    _change(10, "update", 4, 3, "Completed", 20, (4, "06:00")),
    _change(3, "update", 1, 2, "Completed", 230, (5, "12:00")),
]
CURRENT = {1: (d("2024-01-02"), dec(230)), 3: (d("2024-01-02"), None), 4: (d("2024-01-03"), dec(20))}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = write_golden_sources(spark, str(tmp_path_factory.mktemp("changes")))
    spark.createDataFrame(CHANGES, schemas.ORDER_CHANGES).write.parquet(f"{folder}/order_changes.parquet")
    return folder


def _batches(spark):
    thirds = [CHANGES[0::3], CHANGES[1::3], CHANGES[2::3]]
    return [spark.createDataFrame(rows, schemas.ORDER_CHANGES) for rows in thirds]


def _orders(df):
    return {r.order_id: (r.order_date.date(), r.total_amount) for r in df.collect()}


def test_streamed_report_follows_changes_across_restarts(spark, shop, tmp_path):
    s, landing = RetailSources(spark, shop), str(tmp_path / "landing")

    def arrive(rows):
        spark.createDataFrame(rows, schemas.ORDER_CHANGES).coalesce(1).write.mode("append").parquet(landing)
        start_order_change_stream(
            spark, landing, s.order_items, s.products, str(tmp_path / "state"), str(tmp_path / "checkpoint"), str(tmp_path / "report")
        ).awaitTermination()
        return sorted(tuple(r) for r in read_published(spark, str(tmp_path / "report"), schemas.DAILY_SALES_SUMMARY).collect())

    # Orders 1 to 3 have the lines of the golden shop: 3, 1 and 2 lines.
    assert arrive(CHANGES[:2]) == [(d("2024-01-01"), dec("690.00"), 1, "Furniture")]
    assert arrive(CHANGES[2:6]) == [(d("2024-01-01"), dec("690.00"), 1, "Furniture"), (d("2024-01-02"), dec("240.00"), 1, "Apparel")]
    # Day 1 loses its last order to day 2, where Furniture then leads.
    assert arrive(CHANGES[6:]) == [
        (d("2024-01-02"), dec("690.00"), 2, "Furniture"),
        (d("2024-01-03"), dec("60.00"), 1, "Electronics"),
    ]
    # Nothing counts twice when changes are delivered again.
    assert arrive(CHANGES) == arrive([])


def test_differences_of_a_batch_come_from_joins_alone(spark, capsys):
    columns = "order_id bigint, change_id bigint, day int, cents bigint"
    earlier = spark.createDataFrame([(1, 1, 10, 500), (1, 3, 11, 500), (2, 9, 10, 70), (3, 4, 10, 5), (4, 5, None, 0), (6, 1, 1, 1)], columns)
    # Order 1 moves to another day, 2 is late, 3 no longer counts, 4 starts to count, 5 is new.
    arrived = spark.createDataFrame([(1, 6, 12, 500), (2, 8, 11, 70), (3, 7, None, 5), (4, 10, 13, 20), (5, 11, 13, 0)], columns)
    differences = order_differences(arrived, earlier)
    assert sorted(tuple(r) for r in differences.collect()) == [
        (1, -1, 11, 500), (1, 1, 12, 500), (3, -1, 10, 5), (4, 1, 13, 20), (5, 1, 13, 0),
    ]
    differences.explain()
    # A call into Python for every order would take hours on a large shop.
    assert not re.search("Pandas|Python|Arrow", capsys.readouterr().out)
