"""Data-quality checks of the report table and the raw tables.

Checks are named ``check_no_nulls_<column>`` (nulls, and NaN in float
columns) and ``check_positive_<column>`` (values below zero; zero and null
pass).  Each job runs all of its checks in one scan and lists them in order;
a failing check never stops the later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.quality import no_nulls, positive, run_checks, verdict
from tillroll.plans.daily_report import DAILY_REPORT_MODEL_SQL, build_daily_report_model
from tillroll.sources.tables import RetailSources
from tillroll.sources.workspace import new_run_dir

REPORT_TABLE_CHECKS = no_nulls("report_date", "total_revenue", "total_orders", "top_selling_category") + positive(
    "total_revenue", "total_orders"
)
BUILT_REPORT_CHECKS = no_nulls("report_date", "total_revenue", "total_orders") + positive("total_revenue", "total_orders")
STORE_ORDERS_CHECKS = no_nulls("order_id", "user_id", "order_date", "status", "total_amount", "updated_at")
ORDER_ITEMS_CHECKS = no_nulls("order_id", "product_id", "quantity", "price_at_purchase") + positive(
    "quantity", "price_at_purchase"
)
TRANSACTIONS_CHECKS = no_nulls("order_id", "product_name", "category", "quantity", "price", "order_date") + positive(
    "order_id", "quantity", "price"
)


def validate_daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report table's six checks on daily_sales_summary, one row each."""
    return run_checks(RetailSources(spark, source_dir).daily_sales_summary, REPORT_TABLE_CHECKS)


def validation_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: whether all six report-table checks pass, and how many failed."""
    return verdict(validate_daily_sales_summary(spark, source_dir))


def check_no_nulls_store_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts for every column of store_orders as named checks."""
    return run_checks(RetailSources(spark, source_dir).store_orders, STORE_ORDERS_CHECKS)


def check_order_items_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and negative-value checks on the order line table."""
    return run_checks(RetailSources(spark, source_dir).order_items, ORDER_ITEMS_CHECKS)


def check_transactions_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and negative-value checks on the transactions export."""
    return run_checks(RetailSources(spark, source_dir).transactions, TRANSACTIONS_CHECKS)


def build_and_validate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the daily_sales_model table, then check the written table.

    The checks read the table by name after the rebuild, so they see what
    was published rather than the plan that produced it.
    """
    path = new_run_dir(spark, "build_and_validate_report") + "/daily_sales_model"
    table = build_daily_report_model(spark, source_dir, "daily_sales_model", path)
    return run_checks(table, BUILT_REPORT_CHECKS)


def _checks_sql(table: str, checks) -> str:
    parts = []
    for i, c in enumerate(checks):
        if c.rule == "no_nulls":
            cond, suffix = f"{c.column} IS NULL", " nulls found"
        else:
            cond, suffix = f"{c.column} < 0", " negative values found"
        parts.append(
            f"SELECT {i + 1} AS position, '{c.name}' AS \"check\", COUNT(*) FILTER (WHERE {cond}) = 0 AS passed, "
            f"CAST(COUNT(*) FILTER (WHERE {cond}) AS VARCHAR) || '{suffix}' AS info FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


VALIDATE_DAILY_SALES_SUMMARY_SQL = _checks_sql("daily_sales_summary", REPORT_TABLE_CHECKS)

VALIDATION_VERDICT_SQL = f"""
SELECT COALESCE(bool_and(passed), true) AS passed,
       CAST(COUNT(*) FILTER (WHERE NOT passed) AS INTEGER) AS failed_checks, CAST(COUNT(*) AS INTEGER) AS checks
FROM ({VALIDATE_DAILY_SALES_SUMMARY_SQL})
"""

CHECK_NO_NULLS_STORE_ORDERS_SQL = _checks_sql("store_orders", STORE_ORDERS_CHECKS)
CHECK_ORDER_ITEMS_QUALITY_SQL = _checks_sql("order_items", ORDER_ITEMS_CHECKS)
CHECK_TRANSACTIONS_QUALITY_SQL = _checks_sql("transactions", TRANSACTIONS_CHECKS)

BUILT_REPORT_CHECKS_SQL = _checks_sql(f"({DAILY_REPORT_MODEL_SQL}) AS model", BUILT_REPORT_CHECKS)
