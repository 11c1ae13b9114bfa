"""Sources and sinks: CSV round trip, partitioned and balanced Parquet exports, JDBC."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import dec, ts
from tests.retail_fixtures import write_golden_sources
from tillroll import schemas
from tillroll.plans.extract import database_extract
from tillroll.plans.transactions import category_sales_report_job, csv_roundtrip, export_by_month, rebalance_export
from tillroll.sources.files import read_csv

# Made-up export rows with the awkward cases: nulls, an empty string,
# trailing and leading spaces, lower case, microseconds, a null date.
ROWS = [
    (1, "Laptop", "Electronics", 3, 1000000, ts("2024-01-01 00:00:00")),
    (1, "Laptop", "Electronics", 3, 1000000, ts("2024-01-01 00:00:00")),
    (2, "Mouse ", "electronics", None, 200000, ts("2024-01-31 23:59:59.123456")),
    (3, None, None, 0, None, None),
    (4, "", " Accessories", 9, 100000, ts("2024-02-01 00:00:00")),
    (6, "\\N", 'a "quoted", text', 1, 1, None),
    (7, "two\nlines", "carriage\rreturn\r\n", 1, 1, None),
    (5, "Keyboard", "Accessories", -1, 4999999, ts("2023-12-31 12:00:00")),
]


def _df(spark):
    return spark.createDataFrame(ROWS, schemas.TRANSACTIONS)


def test_csv_round_trip_keeps_every_value_and_type(spark, tmp_path):
    back = csv_roundtrip(_df(spark), str(tmp_path / "csv"))
    assert back.schema == schemas.TRANSACTIONS
    assert Counter(tuple(r) for r in back.collect()) == Counter(ROWS)


def test_category_report_from_headed_csv(spark, tmp_path):
    csv = tmp_path / "transactions.csv"
    csv.write_text(
        "order_id,product_name,category,quantity,price,order_date\n"
        "1,Laptop,Electronics,3,1000000,2024-01-01 00:00:00\n"
        "2,Mouse,Electronics,2,200000,2024-01-01 00:01:00\n"
        "3,Monitor,Electronics,6,3000000,2024-01-01 00:02:00\n"
        "4,Keyboard,Accessories,9,100000,2024-01-01 00:03:00\n"
        "5,Mouse,Accessories,,500000,2024-01-01 00:04:00\n"
    )
    out = category_sales_report_job(spark, str(csv), str(tmp_path / "report"))
    assert sorted(tuple(r) for r in out.collect()) == [("Accessories", 100000, 9.0), ("Electronics", 4000000, 4.5)]


def test_month_partitions_hold_every_row_and_prune(spark, tmp_path):
    path = str(tmp_path / "by_month")
    counts = {r.month: r.rows for r in export_by_month(_df(spark), path).collect()}
    assert sum(counts.values()) == len(ROWS)
    assert counts[None] == 3
    one_month = spark.read.parquet(path).where("month = date'2024-01-01'")
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert one_month.count() == 3


def test_balanced_export_keeps_rows_and_spreads_them(spark, tmp_path):
    df = spark.range(10_000).selectExpr("id", "id % 7 AS k").repartition(3)
    path = str(tmp_path / "even")
    profile = {r.partition_id: r["count"] for r in rebalance_export(df, path, 4).collect()}
    assert sorted(profile) == [0, 1, 2, 3]
    assert sum(profile.values()) == 10_000
    assert all(abs(c - 2500) <= 125 for c in profile.values())
    back = spark.read.parquet(path)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())


def test_database_extract_matches_exact_filter(spark, tmp_path):
    golden = write_golden_sources(spark, str(tmp_path / "golden"))
    got = Counter((r.order_id, r.category) for r in database_extract(spark, golden, num_partitions=3).collect())
    # Completed orders 1-6 with catalog products; order 8 ('completed') and
    # order 10 (unknown product) give no rows.
    want = Counter({(1, "Furniture"): 2, (1, "Electronics"): 1, (2, "Apparel"): 1, (3, "Furniture"): 1,
                    (3, "Apparel"): 1, (4, None): 2, (4, "Electronics"): 1, (5, None): 1, (6, "Electronics"): 1})
    assert got == want
    amounts = {r.order_id: r.total_amount for r in database_extract(spark, golden).collect()}
    assert amounts[5] is None and amounts[1] == dec("230.00")


def test_csv_read_infers_types_without_a_schema(spark, tmp_path):
    csv = tmp_path / "inferred.csv"
    csv.write_text("order_id,price,order_date,name\n1,100000,2024-01-01 00:00:00,Laptop\n2,,2024-01-01 00:01:00,\n")
    df = read_csv(spark, str(csv))
    types = {f.name: f.dataType.simpleString() for f in df.schema}
    assert types["order_id"] == "int" and types["price"] == "int" and types["name"] == "string"
    assert types["order_date"].startswith("timestamp")
    assert [r.price for r in df.orderBy("order_id").collect()] == [100000, None]


def test_one_csv_without_line_breaks_is_split(spark, tmp_path):
    csv = tmp_path / "export.csv"
    csv.write_text("id,name\n" + "".join(f'{i},"name, {i}"\n' for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        whole, split = (read_csv(spark, str(csv), line_breaks=breaks) for breaks in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert sorted(split.collect()) == sorted(whole.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_timestamp_that_does_not_parse_stops_the_read(spark, tmp_path):
    # Made-up export with one deliberately malformed time.
    lines = ["order_id,product_name,category,quantity,price,order_date", "1,Mouse,Accessories,1,5,2024-01-01 10:00:00", "2,Mouse,Accessories,1,5,yesterday"]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path / "export.csv"), schemas.TRANSACTIONS).collect()
