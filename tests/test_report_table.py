"""The report table survives stopped runs and empty batches; the command line writes to it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import d, dec
from tests.retail_fixtures import write_golden_sources
from tillroll import cli, schemas
from tillroll.functions.columns import seconds_between, trimmed_lower
from tillroll.plans.daily_report import stage_row_counts, upsert_daily_report
from tillroll.sources.workspace import rename_path

OLD = (d("2020-01-01"), dec("5.00"), 1, "Old")


def _table(spark, path):
    spark.createDataFrame([OLD], schemas.DAILY_SALES_SUMMARY).write.parquet(path)
    return path


def test_rerun_after_a_stopped_swap_keeps_earlier_days(spark, tmp_path):
    source, target = str(tmp_path / "src"), _table(spark, str(tmp_path / "report"))
    write_golden_sources(spark, source)
    # What a run leaves that stops between the two renames.
    rename_path(spark, target, f"{target}.__replaced-20240101T000000000000-aa")
    upsert_daily_report(spark, source, target)
    rows = {r.report_date: tuple(r) for r in spark.read.parquet(target).collect()}
    assert rows[OLD[0]] == OLD and len(rows) > 1


def test_empty_report_leaves_the_table(spark, tmp_path):
    source, target = str(tmp_path / "src"), _table(spark, str(tmp_path / "report"))
    for name in ("store_orders", "order_items", "products"):
        spark.createDataFrame([], getattr(schemas, name.upper())).write.parquet(f"{source}/{name}.parquet")
    assert upsert_daily_report(spark, source, target).count() == 0
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [OLD]
    assert {r.stage: r.rows for r in stage_row_counts(spark, source).collect()} == {"orders": 0, "extracted": 0, "report": 0}


def test_command_line_upserts_and_reports_failed_checks(spark, tmp_path):
    source, target = str(tmp_path / "src"), _table(spark, str(tmp_path / "report"))
    write_golden_sources(spark, source)
    assert cli.main(["run", "daily_sales_summary_etl", "--source", source, "--target", target]) == 0
    assert OLD[0] in {r.report_date for r in spark.read.parquet(target).collect()}
    csv = tmp_path / "t.csv"
    csv.write_text("order_id,product_name,category,quantity,price,order_date\n1,Mouse,A,3,10,2024-01-01 00:00:00\n")
    out = str(tmp_path / "out")
    assert cli.main(["run", "category_sales_report", "--csv", str(csv), "--output", out]) == 0
    for _ in range(2):
        assert cli.main(["run", "category_sales_report", "--csv", str(csv), "--output", out]) == 0
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("A", 10, 3.0)]
    csv.write_text("order_id,product_name,category,quantity,price,order_date\n1,Mouse,A,-3,10,2024-01-01 00:00:00\n")
    assert cli.main(["run", "check_transactions_quality", "--csv", str(csv)]) == 1


def test_differences_ignore_the_session_time_zone(spark):
    times = [(dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 11, 3, 30)), (dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1, 23, 59, 58))]
    df = spark.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(seconds_between(F.col("a"), F.col("b"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [176_400, -2]


def test_white_space_of_any_script_is_trimmed(spark):
    df = spark.createDataFrame([("\u00a0 Furniture\u2003",), (None,)], "c string")
    assert [r[0] for r in df.select(trimmed_lower("c")).collect()] == ["furniture", None]
