"""Both daily report versions against a plain-Python computation on random small shops."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll import schemas
from tillroll.plans.daily_report import completed_lines, daily_report, daily_report_model

CATEGORIES = ["A", "B", "b", "A ", None]
STATUSES = ["Completed", "Completed", "completed", "Pending", None]

order_st = st.tuples(
    st.sampled_from(STATUSES),
    st.one_of(st.none(), st.integers(0, 5)),  # day offset
    st.one_of(st.none(), st.integers(0, 300)),  # total amount
    st.lists(st.tuples(st.integers(1, 7), st.integers(1, 3)), max_size=5),  # (product, repeats)
)


def _expected(products, orders):
    lines = []
    for oid, (status, day, amount, items) in enumerate(orders):
        if status != "Completed" or day is None:
            continue
        for pid, repeats in items:
            if pid in products:
                lines += [(day, oid, amount, products[pid])] * repeats
    by_day = defaultdict(list)
    for line in lines:
        by_day[line[0]].append(line)
    upsert, model = {}, {}
    for day, ls in by_day.items():
        amounts = [a for _, _, a, _ in ls if a is not None]
        revenue = sum(amounts) if amounts else None
        orders_n = len({o for _, o, _, _ in ls})
        counts = Counter(c for _, _, _, c in ls)
        non_null = sorted((-n, c) for c, n in counts.items() if c is not None)
        every = sorted((-n, c is None, c or "") for c, n in counts.items())
        date = dt.date(2024, 1, 1) + dt.timedelta(days=day)
        upsert[date] = (decimal.Decimal(revenue or 0), orders_n, non_null[0][1] if non_null else None)
        top = every[0]
        model[date] = (None if revenue is None else decimal.Decimal(revenue), orders_n, None if top[1] else top[2])
    return upsert, model


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    categories=st.lists(st.sampled_from(CATEGORIES), min_size=6, max_size=6),
    orders=st.lists(order_st, min_size=1, max_size=12),
)
def test_reports_match_plain_python(spark, categories, orders):
    # Product 7 is never in the catalog.
    products = {pid: cat for pid, cat in zip(range(1, 7), categories)}
    prod_df = spark.createDataFrame(
        [(pid, f"p{pid}", cat, decimal.Decimal(1)) for pid, cat in products.items()], schemas.PRODUCTS
    )
    order_rows, item_rows = [], []
    for oid, (status, day, amount, items) in enumerate(orders):
        when = None if day is None else dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=day)
        order_rows.append((oid, 1, when, status, None if amount is None else decimal.Decimal(amount), dt.datetime(2024, 2, 1)))
        for pid, repeats in items:
            item_rows += [(oid, pid, 1, decimal.Decimal(1))] * repeats
    orders_df = spark.createDataFrame(order_rows, schemas.STORE_ORDERS)
    items_df = spark.createDataFrame(item_rows, schemas.ORDER_ITEMS)
    lines = completed_lines(orders_df, items_df, prod_df)
    want_upsert, want_model = _expected(products, orders)
    got_upsert = {r.report_date: (r.total_revenue, r.total_orders, r.top_selling_category) for r in daily_report(lines).collect()}
    got_model = {r.report_date: (r.total_revenue, r.total_orders, r.top_selling_category)
                 for r in daily_report_model(lines).collect()}
    assert got_upsert == want_upsert
    assert got_model == want_model
