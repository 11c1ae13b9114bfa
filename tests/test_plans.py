"""Plan checks: filters reach the scans, scans read only needed columns, no Python in the reports."""

from __future__ import annotations

import re

from tillroll.plans import daily_report, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_pruning_reach_the_orders_scan(spark, sf001):
    plan = _plan(daily_report.daily_report(daily_report._sources_lines(spark, sf001)))
    orders_scans = [line for line in plan.splitlines() if "store_orders.parquet" in line]
    assert orders_scans
    for line in orders_scans:
        assert "EqualTo(status,Completed)" in line
        schema = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        assert "updated_at" not in schema and "user_id" not in schema


def test_reports_run_without_python(spark, sf001):
    for df in (
        daily_report.daily_report(daily_report._sources_lines(spark, sf001)),
        daily_report.daily_report_model(daily_report._sources_lines(spark, sf001)),
        sales.daily_units_by_category(spark, sf001),
    ):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_line_scan_reads_two_columns(spark, sf001):
    plan = _plan(daily_report.daily_report(daily_report._sources_lines(spark, sf001)))
    item_schemas = {
        re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        for line in plan.splitlines()
        if "order_items.parquet" in line and "ReadSchema" in line
    }
    assert item_schemas <= {"order_id:bigint,product_id:bigint", "product_id:bigint"}
