"""The command-line runner lists jobs and runs one."""

from __future__ import annotations

import os

from tests.conftest import data_root
from tillroll import cli


def test_lists_every_job_with_a_source_folder():
    names = set(cli.jobs())
    assert {"daily_sales_summary_etl", "monthly_sales_summary", "category_sales_report"} <= names
    assert "upsert_daily_report" not in names


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "monthly")
    assert cli.main(["run", "monthly_sales_summary", "--source", os.path.join(data_root(), "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
