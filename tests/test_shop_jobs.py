"""Price history, imports, publishing, resent lines and new shops on rows worked out by hand."""

from __future__ import annotations

import re

import pytest

from tests.conftest import d, dec, ts
from tests.retail_fixtures import write_golden_sources
from tillroll import cli, schemas
from tillroll.plans.customers import active_buyers_trailing, buyer_reactivation_months
from tillroll.plans.order_lines import order_lines_without_resends
from tillroll.plans.price_history import order_line_price_audit, price_change_sales_effect
from tillroll.plans.publishing import import_transactions, publish_checked_report
from tillroll.plans.sales import _first_seen, revenue_change_drivers, sales_dashboard_totals
from tillroll.plans.seed import fill_new_shop
from tillroll.plans.validation import build_and_validate_report
from tillroll.sources.workspace import replace_tables


def _write_shop(spark, folder, **tables):
    """Tables of a shop by name, the others empty."""
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _order(order_id, placed, user_id=1, status="Completed", amount=0):
    return (order_id, user_id, ts(placed) if placed else None, status, None if amount is None else dec(amount), ts("2024-06-01 00:00:00"))


@pytest.fixture(scope="module")
def priced_shop(spark, tmp_path_factory):
    prices = [
        (1, dec(100), ts("2024-01-01 00:00:00")), (1, dec(80), ts("2024-01-10 00:00:00")), (1, dec(80), ts("2024-01-10 00:00:00")),
        (1, dec(100), ts("2024-01-13 00:00:00")), (2, dec(50), ts("2024-02-01 00:00:00")),
        (3, dec(10), ts("2024-01-01 00:00:00")), (3, None, ts("2024-01-05 00:00:00")), (3, dec(20), ts("2024-01-06 00:00:00")),
    ]
    orders = [
        _order(1, "2024-01-09 23:59:59"), _order(2, "2024-01-10 00:00:00"), _order(3, "2024-01-12 00:00:00", status="completed"),
        _order(4, None), _order(5, "2024-01-05 12:00:00"), _order(6, "2024-01-20 00:00:00"),
    ]
    lines = [
        (1, 1, 2, dec(200)),  # both prices fit
        (2, 1, 1, dec(80)), (2, 1, 1, dec(80)),  # the promotion's price, sent twice
        (2, 1, 1, dec(100)),  # today's price during the promotion
        (2, 1, 1, dec(7)), (3, 1, 2, dec(160)),
        (4, 1, 1, dec(1)), (99, 1, 1, dec(100)),  # no date, and no such order
        (5, 2, 1, dec(50)), (5, 2, 1, dec(49)),  # before the first price
        (5, 3, 1, dec(10)),  # the price then is null
        (6, 1, -1, dec(-100)), (6, 1, None, dec(100)), (6, 77, 1, dec(5)),
    ]
    products = [(1, "Desk", "Furniture", dec(100)), (2, "Cable", "Electronics", dec(50)), (3, "Cup", None, None)]
    folder = tmp_path_factory.mktemp("priced")
    return _write_shop(spark, folder, products=products, store_orders=orders, order_items=lines, product_prices=prices)


def test_price_then_and_now_tell_changes_from_wrong_subtotals(spark, priced_shop):
    got = sorted(((r.order_id, r.product_id, r.price_at_purchase, r.price_then, r.finding) for r in order_line_price_audit(spark, priced_shop).collect()), key=str)
    assert got == sorted([
        (2, 1, dec("80.00"), dec("80.00"), "price change"), (2, 1, dec("80.00"), dec("80.00"), "price change"),
        (2, 1, dec("100.00"), dec("80.00"), "change missed"), (2, 1, dec("7.00"), dec("80.00"), "wrong subtotal"),
        (3, 1, dec("160.00"), dec("80.00"), "price change"), (4, 1, dec("1.00"), None, "no price known"),
        (5, 2, dec("49.00"), None, "no price known"), (5, 3, dec("10.00"), None, "no price known"),
    ], key=str)


def test_a_sale_counts_around_every_price_change_near_it(spark, priced_shop):
    got = {(r.product_id, r.valid_from): (r.old_price, r.new_price, r.units_before, r.units_after) for r in price_change_sales_effect(spark, priced_shop).collect()}
    assert got == {
        # Order 3 is not completed; order 6 comes exactly seven days after the second change.
        (1, ts("2024-01-10 00:00:00")): (dec("100.00"), dec("80.00"), 2, 4),
        (1, ts("2024-01-13 00:00:00")): (dec("80.00"), dec("100.00"), 6, 0),
    }


def test_price_changes_are_never_copied_to_every_task(spark, priced_shop, capsys):
    price_change_sales_effect(spark, priced_shop).explain()
    plan = capsys.readouterr().out
    # They grow with the shop, and each is repeated for the periods that it touches.
    assert re.search(r"SortMergeJoin \[product_id#\w+, period#\w+\]", plan)


def test_import_sets_malformed_lines_aside_and_loads_each_order_once(spark, tmp_path):
    # Made-up delivery with deliberately malformed values.
    header = "order_id,product_name,category,quantity,price,order_date\n"
    first = header + (
        '1,"Mouse ""XL"", grey\nnew",Accessories,2,100,2024-01-01 10:00:00\n'
        '2,"",,,,\n3,Laptop,Electronics,n/a,5,2024-01-01 10:00:00\n,Laptop,Electronics,1,5,2024-01-01 10:00:00\n'
        '4,Monitor ,Electronics,1,5,not a time\n2,"",,,,\n'
    )
    (tmp_path / "first.csv").write_text(first)
    (tmp_path / "second.csv").write_text(header + "2,\"\",,,,\n5,Mouse,,0,7,2024-02-01 00:00:00\n")
    table, aside = str(tmp_path / "table"), str(tmp_path / "aside")
    files = [str(tmp_path / f"{name}.csv") for name in ("first", "first", "second")]
    assert [import_transactions(spark, f, table, aside) for f in files] == [
        {"loaded": 2, "repeated": 1, "malformed": 3},
        {"loaded": 0, "repeated": 3, "malformed": 3},
        {"loaded": 1, "repeated": 1, "malformed": 0},
    ]
    assert sorted((tuple(r) for r in spark.read.parquet(table).collect()), key=lambda r: r[0]) == [
        (1, 'Mouse "XL", grey\nnew', "Accessories", 2, 100, ts("2024-01-01 10:00:00")),
        (2, "", None, None, None, None),
        (5, "Mouse", None, 0, 7, ts("2024-02-01 00:00:00")),
    ]
    assert {r.line for r in spark.read.parquet(aside).collect()} >= {
        "3,Laptop,Electronics,n/a,5,2024-01-01 10:00:00", "4,Monitor ,Electronics,1,5,not a time"
    }


def test_days_that_fail_a_check_are_held_back(spark, tmp_path):
    # Day 4 of the golden shop has no revenue figure.
    shop, target = write_golden_sources(spark, str(tmp_path / "shop")), str(tmp_path / "report")
    earlier = [(d("2024-01-04"), dec(11), 3, "Apparel"), (d("2024-01-01"), dec(1), 1, None), (d("2023-12-31"), dec(9), 2, None)]
    spark.createDataFrame(earlier, schemas.DAILY_SALES_SUMMARY).write.parquet(target)
    days = {r.report_date.day: r.failed_check for r in publish_checked_report(spark, shop, target).collect()}
    assert days == {1: None, 2: None, 3: None, 4: "check_no_nulls_total_revenue"}
    table = {r.report_date: (r.total_revenue, r.total_orders) for r in spark.read.parquet(target).collect()}
    assert table[d("2024-01-04")] == (dec("11.00"), 3)
    assert table[d("2023-12-31")] == (dec("9.00"), 2)
    assert table[d("2024-01-01")] == (dec("710.00"), 2)
    assert [r.report_date for r in spark.read.parquet(f"{target}_held_back").collect()] == [d("2024-01-04")]
    assert cli.main(["run", "publish_checked_report", "--source", shop, "--target", target, "--output", str(tmp_path / "out")]) == 1


def test_resent_lines_go_and_repeat_purchases_stay(spark, tmp_path):
    line = (1, 1, dec(10))
    lines = [(o, *line) for o in (1, 1, 2, 2, 3, 3, 4, 4, 5, 5)] + [(1, 2, None, None), (1, 2, None, None), (6, *line)]
    totals = {1: 10, 2: 20, 3: 15, 4: None, 6: 99}  # order 5 is unknown
    shop = _write_shop(spark, tmp_path / "shop", order_items=lines, store_orders=[_order(o, None, amount=a) for o, a in totals.items()])
    target = str(tmp_path / "lines")
    counts = {}
    for row in order_lines_without_resends(spark, shop, target).collect():
        counts[row.order_id] = counts.get(row.order_id, 0) + 1
    assert counts == {1: 2, 2: 2, 3: 2, 4: 2, 5: 2, 6: 1}
    unclear = {tuple(r) for r in spark.read.parquet(f"{target}_unclear").collect()}
    assert unclear == {(o, t, dec("20.00"), dec("10.00")) for o, t in ((3, dec("15.00")), (4, None), (5, None))}


def test_new_shop_is_filled_once_and_repeatably(spark, tmp_path):
    users = [(n, None, None, None) for n in (3, 5)]
    source, target = _write_shop(spark, tmp_path / "accounts", users=users), str(tmp_path / "shop")
    rows = fill_new_shop(spark, source, target, n_orders=40, as_of="2026-01-01 00:00:00").collect()
    assert {r.user_id for r in rows} == {3, 5} and len({r.order_id for r in rows}) == 40
    assert all(None not in r and ts("2025-01-01 00:00:00") <= r.order_date <= ts("2026-01-01 00:00:00") for r in rows)
    assert build_and_validate_report(spark, target).where("passed").count() > 0
    with pytest.raises(ValueError, match="not new"):
        fill_new_shop(spark, source, target)
    again = fill_new_shop(spark, source, str(tmp_path / "other"), n_orders=40, as_of="2026-01-01 00:00:00").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    recent = fill_new_shop(spark, source, str(tmp_path / "now"), n_orders=5).collect()
    assert recent and all(r.order_date is not None for r in recent)
    nobody = _write_shop(spark, tmp_path / "nobody")
    assert fill_new_shop(spark, nobody, str(tmp_path / "empty")).isEmpty()


def test_tables_replaced_together_are_put_back_together(spark, tmp_path):
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    spark.range(3).write.parquet(one)
    with pytest.raises(Exception, match="broken"):
        replace_tables({one: spark.range(5), two: spark.range(1).selectExpr("raise_error('broken') AS id")})
    assert spark.read.parquet(one).count() == 3


@pytest.fixture(scope="module")
def sales_shop(spark, tmp_path_factory):
    orders = [
        _order(1, "2024-01-05 10:00:00", 1), _order(2, "2024-01-07 10:00:00", 2), _order(3, "2024-02-06 10:00:00", 1),
        _order(4, "2024-06-06 10:00:00", 1), _order(5, "2024-06-30 10:00:00", 2), _order(6, "2024-02-07 10:00:00", None),
        _order(7, "2024-02-07 10:00:00", 9, "Pending"),
    ]
    lines = [
        (1, 1, 2, dec(20)), (1, 2, 1, dec(5)), (2, 1, 2, dec(20)), (3, 1, 6, dec(90)), (3, 3, 1, dec(8)),
        (6, 1, None, dec(4)), (7, 1, 1, dec(10)), (4, 4, 1, None),
    ]
    products = [(1, "Cup", "Kitchen", dec(10)), (2, "Pen", None, dec(5)), (3, "Mat", "Kitchen", dec(8))]
    return _write_shop(spark, tmp_path_factory.mktemp("sales"), products=products, store_orders=orders, order_items=lines)


def test_buyers_return_after_three_quiet_months(spark, sales_shop):
    got = {r.month.month: tuple(r)[1:] for r in buyer_reactivation_months(spark, sales_shop).collect()}
    # Buyer 1 was away from 6 February, buyer 2 from 7 January.
    assert got == {1: (0, None, None), 2: (0, None, None), 6: (2, 148.0, 148.0)}


def test_buyers_stay_active_for_a_week_and_a_month(spark, sales_shop):
    got = {r.report_date: tuple(r)[1:] for r in active_buyers_trailing(spark, sales_shop).collect()}
    assert len(got) == 178
    assert [got[d(day)] for day in ("2024-01-05", "2024-01-07", "2024-01-12", "2024-02-05", "2024-02-06", "2024-06-30")] == [
        (1, 1, 1), (1, 2, 2), (0, 1, 2), (0, 0, 1), (1, 1, 1), (1, 1, 2)
    ]


def test_change_in_revenue_splits_into_units_prices_and_range(spark, sales_shop):
    # Product 1 went from 4 units at 10 to 6 at 15; product 2 went and product 3 came.
    assert [tuple(r) for r in revenue_change_drivers(spark, sales_shop).collect()] == [
        (d("2024-02-01"), dec("53.00"), 20.0, 30.0, dec("3.00"))
    ]


def test_dashboard_levels_add_up(spark, sales_shop):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in sales_dashboard_totals(spark, sales_shop).where("month IS NULL OR month = DATE'2024-01-01'").collect()}
    jan = d("2024-01-01")
    assert got == {
        ("all", jan, None, None): (5, dec("45.00"), 2, 2), ("category", jan, "Kitchen", None): (4, dec("40.00"), 2, 2),
        ("category", jan, None, None): (1, dec("5.00"), 1, 1), ("product", jan, "Kitchen", 1): (4, dec("40.00"), 2, 2),
        ("product", jan, None, 2): (1, dec("5.00"), 1, 1), ("all", None, None, None): (12, dec("147.00"), 4, 2),
        ("category", None, "Kitchen", None): (11, dec("142.00"), 4, 2), ("category", None, None, None): (1, dec("5.00"), 1, 1),
        ("product", None, "Kitchen", 1): (10, dec("134.00"), 4, 2), ("product", None, "Kitchen", 3): (1, dec("8.00"), 1, 1),
        ("product", None, None, 2): (1, dec("5.00"), 1, 1),
    }


def test_each_buyer_counts_where_a_level_sees_them_first(spark):
    schema = "user_id bigint, month date, category string, product_id bigint"
    jan, feb = d("2024-01-01"), d("2024-02-01")
    sold = spark.createDataFrame([(7, jan, None, 1), (7, jan, "A", 2), (7, feb, "A", 2), (7, feb, "A", 2), (8, feb, "A", 3), (None, jan, "A", 2)], schema)
    seen = _first_seen(sold, "user_id", 6)
    # One row per month and product, however many buyers there are, and the flags add up to distinct buyers.
    assert seen.count() == 4
    totals = seen.groupBy().sum().first().asDict()
    got = {level: totals[f"sum(user_id_{level})"] for level in ("all", "category", "product", "all_month", "category_month", "product_month")}
    assert got == {"all": 2, "category": 3, "product": 3, "all_month": 3, "category_month": 4, "product_month": 4}
