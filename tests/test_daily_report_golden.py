"""Golden cases of the daily report, its upsert and its rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import d, dec
from tests.retail_fixtures import write_golden_sources
from tillroll import schemas
from tillroll.operators.merge import upsert_by_key
from tillroll.plans import daily_report as dr


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden_sources(spark, str(tmp_path_factory.mktemp("golden")))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_version_rules(spark, golden):
    got = _rows(dr.daily_report(dr._sources_lines(spark, golden)))
    assert got == [
        (d("2024-01-01"), dec("710.00"), 2, "Furniture"),
        (d("2024-01-02"), dec("240.00"), 1, "Apparel"),
        (d("2024-01-03"), dec("60.00"), 1, "Electronics"),
        (d("2024-01-04"), dec("0.00"), 1, None),
    ]


def test_model_version_rules(spark, golden):
    got = _rows(dr.daily_report_model(dr._sources_lines(spark, golden)))
    assert got == [
        (d("2024-01-01"), dec("710.00"), 2, "Furniture"),
        (d("2024-01-02"), dec("240.00"), 1, "Apparel"),
        (d("2024-01-03"), dec("60.00"), 1, None),
        (d("2024-01-04"), None, 1, None),
    ]


def test_order_grain_revenue(spark, golden):
    got = {r.report_date: r.order_revenue for r in dr.daily_revenue_order_grain(spark, golden).collect()}
    assert got == {
        d("2024-01-01"): dec("250.00"),
        d("2024-01-02"): dec("120.00"),
        d("2024-01-03"): dec("20.00"),
        d("2024-01-04"): dec("0.00"),
    }


def test_rule_differences_list_only_disagreeing_days(spark, golden):
    got = _rows(dr.report_rule_differences(spark, golden))
    assert got == [
        (d("2024-01-03"), dec("60.00"), dec("60.00"), "Electronics", None),
        (d("2024-01-04"), dec("0.00"), None, None, None),
    ]


def test_stage_counts(spark, golden):
    got = [tuple(r) for r in dr.stage_row_counts(spark, golden).collect()]
    # Completed lines with a catalog product: orders 1-6 (order 6 has no date).
    assert got == [("orders", 10), ("extracted", 11), ("report", 4)]


def _target(spark, path):
    rows = [(d("2023-12-31"), dec(5), 1, "Old"), (d("2024-01-01"), dec(1), 1, "Old")]
    spark.createDataFrame(rows, schemas.DAILY_SALES_SUMMARY).write.parquet(path)


def test_upsert_keeps_replaces_and_adds(spark, golden, tmp_path):
    target = str(tmp_path / "daily_sales_summary")
    _target(spark, target)
    dr.upsert_daily_report(spark, golden, target)
    first = _rows(spark.read.parquet(target))
    assert len(first) == 5
    assert first[0] == (d("2023-12-31"), dec("5.00"), 1, "Old")
    assert first[1] == (d("2024-01-01"), dec("710.00"), 2, "Furniture")
    dr.upsert_daily_report(spark, golden, target)
    assert _rows(spark.read.parquet(target)) == first
    empty = spark.createDataFrame([], schemas.DAILY_SALES_SUMMARY)
    upsert_by_key(empty, target, "report_date")
    assert _rows(spark.read.parquet(target)) == first


def test_failed_upsert_leaves_target_and_raises(spark, golden, tmp_path):
    target = str(tmp_path / "daily_sales_summary")
    _target(spark, target)
    before = _rows(spark.read.parquet(target))
    report = dr.daily_report(dr._sources_lines(spark, golden))
    broken = report.withColumn(
        "total_orders", F.when(F.col("total_orders") > 0, F.raise_error(F.lit("write failed"))).cast("bigint")
    )
    with pytest.raises(Exception):
        upsert_by_key(broken, target, "report_date")
    assert _rows(spark.read.parquet(target)) == before


def test_duplicate_batch_keys_are_rejected(spark, tmp_path):
    target = str(tmp_path / "t")
    rows = [(d("2024-01-01"), dec(1), 1, "A"), (d("2024-01-01"), dec(2), 1, "B")]
    with pytest.raises(ValueError):
        upsert_by_key(spark.createDataFrame(rows, schemas.DAILY_SALES_SUMMARY), target, "report_date")


def test_rebuild_drops_days_missing_from_source(spark, golden, tmp_path):
    path = str(tmp_path / "model")
    old = [(d("2023-12-31"), dec(5), 1, "Old")]
    spark.createDataFrame(old, schemas.DAILY_SALES_SUMMARY).write.option("path", path).saveAsTable("golden_daily_model")
    table = dr.build_daily_report_model(spark, golden, "golden_daily_model", path)
    dates = [r.report_date for r in table.collect()]
    assert len(dates) == 4 and d("2023-12-31") not in dates


def test_incremental_recomputes_touched_days_in_full(spark, golden, tmp_path):
    target = str(tmp_path / "daily_sales_summary")
    _target(spark, target)
    # Every golden order was updated on 2024-02-01, so every day is touched.
    batch = dr.daily_sales_summary_incremental(spark, golden, since="2024-01-15 00:00:00", target_path=target)
    assert len(batch.collect()) == 4
    assert len(spark.read.parquet(target).collect()) == 5
    none = dr.daily_sales_summary_incremental(spark, golden, since="2030-01-01 00:00:00", target_path=target)
    assert none.collect() == []
