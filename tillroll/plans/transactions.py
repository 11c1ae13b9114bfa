"""Jobs over the flat transactions export.

The export is a headed sales file (order_id, product_name, category,
quantity, price, order_date) unrelated to the relational shop tables.
Re-delivered copies are counted each time unless a job removes them;
strings compare exactly as stored and null is a group of its own.

Every aggregation here is a partially aggregated group-by, so a hot key (a
category, a day, a block of copies) is combined map-side and never lands on
one reducer whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.columns import day_of, month_of
from tillroll.operators.partitioning import partition_count, spread_evenly, written_partition_row_counts
from tillroll.sources.files import read_csv, write_csv, write_parquet
from tillroll.sources.tables import RetailSources
from tillroll.sources.workspace import new_run_dir

log = logging.getLogger(__name__)

COLUMNS = [f.name for f in schemas.TRANSACTIONS.fields]


def _revenue():
    """Sum of price x quantity over rows where both are present (null over none)."""
    return F.sum(F.col("price") * F.col("quantity"))


def category_sales(transactions: DataFrame, min_quantity: int = 2) -> DataFrame:
    """Per category: summed price (not times quantity) and mean quantity of rows with quantity > min."""
    return (
        transactions.where(F.col("quantity") > min_quantity)
        .groupBy("category")
        .agg(F.sum("price").alias("total_sales"), F.avg("quantity").alias("avg_qty"))
    )


def category_sales_report_job(spark: SparkSession, csv_path: str, out_path: str, line_breaks: bool = True) -> DataFrame:
    """Read the headed export with its schema, write the category report as Parquet.

    ``line_breaks=False`` declares that no quoted text of the export holds a line break; see ``read_csv``.
    """
    write_parquet(category_sales(read_csv(spark, csv_path, schemas.TRANSACTIONS, line_breaks)), out_path)
    return spark.read.parquet(out_path)


def category_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category report of the export, written as Parquet and read back."""
    out = new_run_dir(spark, "category_sales_report") + "/category_sales"
    write_parquet(category_sales(RetailSources(spark, source_dir).transactions), out)
    return spark.read.parquet(out).select("category", "total_sales", "avg_qty")


def category_sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, units, summed price and revenue per (category, product_name)."""
    t = RetailSources(spark, source_dir).transactions
    return t.groupBy("category", "product_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").alias("units"),
        F.sum("price").alias("total_price"),
        _revenue().alias("revenue"),
    )


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Per day of order_date (nulls dropped): rows, units, summed price, revenue."""
    return (
        transactions.where(F.col("order_date").isNotNull())
        .groupBy(day_of("order_date").alias("report_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("quantity").alias("units"),
            F.sum("price").alias("total_price"),
            _revenue().alias("revenue"),
        )
    )


def transactions_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day rows, units, summed price and price-times-quantity revenue."""
    return daily_totals(RetailSources(spark, source_dir).transactions)


def deduplicated(transactions: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal), with how many copies arrived."""
    return transactions.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def transactions_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export with re-delivered copies removed, written as Parquet and read back."""
    out = new_run_dir(spark, "transactions_dedup") + "/transactions_dedup"
    write_parquet(deduplicated(RetailSources(spark, source_dir).transactions), out)
    return spark.read.parquet(out).select(*COLUMNS, "copies")


def monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category report per calendar month (rows with quantity > 2 and a date)."""
    t = RetailSources(spark, source_dir).transactions
    return (
        t.where((F.col("quantity") > 2) & F.col("order_date").isNotNull())
        .groupBy(month_of("order_date").alias("month"), "category")
        .agg(F.sum("price").alias("total_sales"), F.avg("quantity").alias("avg_qty"))
    )


def transactions_top_days(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` days with the highest price-times-quantity revenue (ties by date)."""
    days = daily_totals(RetailSources(spark, source_dir).transactions).where(F.col("revenue").isNotNull())
    order = [F.desc("revenue"), F.asc("report_date")]
    top = days.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "report_date", "revenue", "rows"
    )


def transactions_quantity_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and summed price per quantity value (null its own row)."""
    t = RetailSources(spark, source_dir).transactions
    return t.groupBy("quantity").agg(F.count(F.lit(1)).alias("rows"), F.sum("price").alias("total_price"))


def transactions_hourly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and units by hour of day."""
    t = RetailSources(spark, source_dir).transactions.where(F.col("order_date").isNotNull())
    return t.groupBy(F.hour("order_date").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("units")
    )


def export_by_month(transactions: DataFrame, out_path: str) -> DataFrame:
    """Write the rows as Parquet partitioned by order month; return rows per partition as read back.

    Rows with a null order_date go to the null-month partition.  Reading one
    month back touches only that partition folder.
    """
    spark = transactions.sparkSession
    by_month = transactions.withColumn("month", month_of("order_date")).hint("rebalance", "month")
    write_parquet(by_month, out_path, partition_by=["month"])
    schema = T.StructType(schemas.TRANSACTIONS.fields + [T.StructField("month", T.DateType())])
    written = spark.read.schema(schema).parquet(out_path)
    return written.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


def transactions_partitioned_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export partitioned by order month, with rows per written partition."""
    out = new_run_dir(spark, "transactions_partitioned_export") + "/transactions_by_month"
    return export_by_month(RetailSources(spark, source_dir).transactions, out)


def rebalance_export(df: DataFrame, out_path: str, n: int = 4) -> DataFrame:
    """Spread rows evenly over ``n`` partitions, write them as ``n`` Parquet files.

    Logs the partition count before and after, and returns rows per
    partition as read back from the written files.
    """
    spark = df.sparkSession
    before = partition_count(df)
    spread = spread_evenly(df, n)
    log.info("partitions before: %d, after: %d", before, n)
    write_parquet(spread, out_path)
    return written_partition_row_counts(spark.read.parquet(out_path))


def repartition_export(spark: SparkSession, source_dir: str, n: int = 4) -> DataFrame:
    """The export rewritten as Parquet over ``n`` even partitions, with rows per partition."""
    out = new_run_dir(spark, "repartition_export") + "/transactions_repartitioned"
    return rebalance_export(RetailSources(spark, source_dir).transactions, out, n)


def csv_roundtrip(transactions: DataFrame, csv_path: str) -> DataFrame:
    """Write the rows as a headed CSV folder and read them back with the declared types."""
    write_csv(transactions.select(*COLUMNS), csv_path)
    return read_csv(transactions.sparkSession, csv_path, schemas.TRANSACTIONS)


def transactions_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export written as headed CSV and read back from the CSV."""
    out = new_run_dir(spark, "transactions_csv_roundtrip") + "/transactions_csv"
    return csv_roundtrip(RetailSources(spark, source_dir).transactions, out)


CATEGORY_SALES_SQL = """
SELECT category, CAST(SUM(price) AS BIGINT) AS total_sales, AVG(quantity) AS avg_qty
FROM transactions WHERE quantity > 2 GROUP BY category
"""

CATEGORY_SALES_BY_PRODUCT_SQL = """
SELECT category, product_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(price) AS BIGINT) AS total_price, CAST(SUM(price * quantity) AS BIGINT) AS revenue
FROM transactions GROUP BY category, product_name
"""

TRANSACTIONS_DAILY_TOTALS_SQL = """
SELECT CAST(order_date AS DATE) AS report_date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(price) AS BIGINT) AS total_price,
       CAST(SUM(price * quantity) AS BIGINT) AS revenue
FROM transactions WHERE order_date IS NOT NULL GROUP BY 1
"""

TRANSACTIONS_DEDUP_SQL = """
SELECT order_id, product_name, category, quantity, price, order_date, CAST(COUNT(*) AS BIGINT) AS copies
FROM transactions GROUP BY ALL
"""

MONTHLY_CATEGORY_SALES_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
       CAST(SUM(price) AS BIGINT) AS total_sales, AVG(quantity) AS avg_qty
FROM transactions WHERE quantity > 2 AND order_date IS NOT NULL GROUP BY 1, 2
"""

TRANSACTIONS_TOP_DAYS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, report_date) AS INTEGER) AS rank, report_date, revenue, rows
FROM ({TRANSACTIONS_DAILY_TOTALS_SQL}) WHERE revenue IS NOT NULL ORDER BY rank LIMIT 10
"""

TRANSACTIONS_QUANTITY_HISTOGRAM_SQL = """
SELECT quantity, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(price) AS BIGINT) AS total_price
FROM transactions GROUP BY quantity
"""

TRANSACTIONS_HOURLY_VOLUME_SQL = """
SELECT CAST(hour(order_date) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(quantity) AS BIGINT) AS units
FROM transactions WHERE order_date IS NOT NULL GROUP BY 1
"""

TRANSACTIONS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS rows
FROM transactions GROUP BY 1
"""

TRANSACTIONS_ROWS_SQL = "SELECT order_id, product_name, category, quantity, price, order_date FROM transactions"
