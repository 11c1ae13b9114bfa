"""Quality checks: golden outcomes, verdict rules and a single scan."""

from __future__ import annotations

import pytest

from tillroll.operators.quality import no_nulls, positive, run_checks, verdict


def test_golden_checks(spark):
    df = spark.createDataFrame(
        [(1, 1.0), (2, 0.0), (3, -2.0), (4, None), (5, float("nan"))], "id int, x double"
    )
    got = [tuple(r) for r in run_checks(df, no_nulls("id", "x") + positive("id", "x")).orderBy("position").collect()]
    assert got == [
        (1, "check_no_nulls_id", True, "0 nulls found"),
        (2, "check_no_nulls_x", False, "2 nulls found"),
        (3, "check_positive_id", True, "0 negative values found"),
        (4, "check_positive_x", False, "1 negative values found"),
    ]
    v = verdict(run_checks(df, no_nulls("id", "x"))).first()
    assert (v.passed, v.failed_checks, v.checks) == (False, 1, 2)


def test_verdict_true_for_no_checks_and_empty_table(spark):
    df = spark.createDataFrame([], "id int, x double")
    assert verdict(run_checks(df, [])).first().passed is True
    assert verdict(run_checks(df, no_nulls("id") + positive("x"))).first().passed is True


def test_unknown_column_raises(spark):
    df = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(ValueError):
        run_checks(df, no_nulls("missing"))


def test_checks_scan_the_table_once(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, 2.0, "a")], "a int, b double, c string").write.parquet(path)
    df = spark.read.parquet(path)
    plan = run_checks(df, no_nulls("a", "b", "c") + positive("a", "b"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
