"""The export generator and the JDBC upsert."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import d, dec
from tillroll import schemas
from tillroll.plans.export_generator import generate_transactions, write_transactions_csv
from tillroll.plans.transactions import category_sales, category_sales_report_job
from tillroll.sources.jdbc import connection_options, read_query, upsert_table


def test_generated_export_rules_and_repeatability(spark):
    a = generate_transactions(spark, n=5000, seed=9)
    rows = a.collect()
    assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in schemas.TRANSACTIONS]
    assert [r.order_id for r in sorted(rows)] == list(range(1, 5001))
    assert {r.product_name for r in rows} == {"Laptop", "Mouse", "Monitor", "Keyboard"}
    assert {r.category for r in rows} == {"Electronics", "Accessories"}
    assert min(r.quantity for r in rows) == 1 and max(r.quantity for r in rows) == 9
    assert all(100_000 <= r.price <= 4_999_999 for r in rows)
    last = max(rows, key=lambda r: r.order_id)
    assert str(last.order_date) == "2024-01-04 11:19:00"
    b = generate_transactions(spark.range(1).sparkSession, n=5000, seed=9).repartition(7)
    assert Counter(tuple(r) for r in b.collect()) == Counter(tuple(r) for r in rows)


def test_generated_csv_feeds_the_category_report(spark, tmp_path):
    path = str(tmp_path / "transactions_csv")
    write_transactions_csv(spark, path, n=2000, seed=4)
    got = sorted(tuple(r) for r in category_sales_report_job(spark, path, str(tmp_path / "report")).collect())
    want = sorted(tuple(r) for r in category_sales(generate_transactions(spark, 2000, 4)).collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(abs(g[2] - w[2]) < 1e-9 for g, w in zip(got, want))


def test_jdbc_upsert_merges_by_key(spark):
    options = connection_options(spark)
    start = [(d("2023-12-31"), dec(5), 1, "Old"), (d("2024-01-01"), dec(1), 1, "Old")]
    spark.createDataFrame(start, schemas.DAILY_SALES_SUMMARY).write.format("jdbc").options(**options).option(
        "dbtable", "daily_sales_summary"
    ).mode("overwrite").save()
    batch = [(d("2024-01-01"), dec(710), 2, "Furniture"), (d("2024-01-02"), None, 1, None)]
    for _ in range(2):
        upsert_table(spark.createDataFrame(batch, schemas.DAILY_SALES_SUMMARY), "daily_sales_summary", "report_date", options)
    rows = read_query(spark, "SELECT * FROM daily_sales_summary", options).orderBy("report_date")
    got = [tuple(r) for r in rows.select(F.col("report_date").cast("date"), "total_revenue", "total_orders",
                                          "top_selling_category").collect()]
    assert got == [
        (d("2023-12-31"), dec("5.00"), 1, "Old"),
        (d("2024-01-01"), dec("710.00"), 2, "Furniture"),
        (d("2024-01-02"), None, 1, None),
    ]
