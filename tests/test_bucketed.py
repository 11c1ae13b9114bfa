"""Bucketed catalog copies: same results, and the line-to-order join needs no shuffle."""

from __future__ import annotations

from tillroll.operators.partitioning import TASK_ROWS, partition_count, spread_by
from tillroll.plans import daily_report
from tillroll.sources.tables import RetailSources, write_bucketed_tables


def test_bucketed_sources_give_same_report_without_join_shuffle(spark, sf001, tmp_path):
    source = write_bucketed_tables(spark, sf001, "shop_bucketed", str(tmp_path / "tables"), buckets=4)
    want = sorted(tuple(r) for r in daily_report.daily_report(daily_report._sources_lines(spark, sf001)).collect())
    got = sorted(tuple(r) for r in daily_report.daily_report(daily_report._sources_lines(spark, source)).collect())
    assert got == want

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        s = RetailSources(spark, source)
        joined = s.order_items.select("order_id", "product_id").join(
            s.store_orders.where("status = 'Completed'").select("order_id", "order_date"), "order_id"
        )
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_more_rows_give_more_tasks_not_larger_ones(spark):
    rows, lines = 40 * TASK_ROWS, spark.range(100).withColumnRenamed("id", "order_id")
    spread = spread_by(lines, rows, "order_id")
    assert partition_count(spread) == 40
    # Grouping keeps these tasks, so none of them sees more rows.
    assert partition_count(spread.groupBy("order_id").count()) == 40
