"""The report's extract run inside a relational database over JDBC.

The three source tables are loaded into the database configured in the
session (an in-process Derby database by default), the join of completed
orders, lines and products runs there, and the result comes back over the
connection - read in parallel key ranges of ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.jdbc import connection_options, execute_statement, load_table, read_query
from tillroll.sources.tables import RetailSources

# The extract query.  Column names are quoted because Spark creates them
# quoted in lower case; text columns arrive as CLOB, which SQL can only
# compare after a CAST to VARCHAR (32672 is Derby's longest VARCHAR).  SQL
# pads the shorter side with blanks when comparing strings, so the length
# test keeps 'Completed ' (trailing space) out, as an exact match must.
EXTRACT_QUERY = """
SELECT o."order_date", o."total_amount", o."order_id", p."category"
FROM store_orders o
JOIN order_items oi ON o."order_id" = oi."order_id"
JOIN products p ON oi."product_id" = p."product_id"
WHERE CAST(o."status" AS VARCHAR(32672)) = 'Completed' AND LENGTH(o."status") = 9
"""

# Indexes on the join keys, so the database joins by index lookups rather
# than nested scans.
INDEXES = [
    'CREATE INDEX store_orders_order_id ON store_orders ("order_id")',
    'CREATE INDEX order_items_order_id ON order_items ("order_id")',
    'CREATE INDEX products_product_id ON products ("product_id")',
]


def database_extract(spark: SparkSession, source_dir: str, num_partitions: int | None = None) -> DataFrame:
    """Load the tables into the configured database and read the completed-line join back."""
    s = RetailSources(spark, source_dir)
    options = connection_options(spark)
    load_table(s.store_orders, "store_orders", options)
    load_table(s.order_items, "order_items", options)
    load_table(s.products.select("product_id", "category"), "products", options)
    for statement in INDEXES:
        execute_statement(spark, statement, options)
    parts = num_partitions or spark.sparkContext.defaultParallelism
    return read_query(spark, EXTRACT_QUERY, options, partition_column="order_id", num_partitions=parts).select(
        "order_date", "total_amount", "order_id", "category"
    )


def database_extract_completed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed lines joined inside an in-process database and read over JDBC."""
    return database_extract(spark, source_dir)


DATABASE_EXTRACT_SQL = """
SELECT o.order_date, o.total_amount, o.order_id, p.category
FROM store_orders o JOIN order_items oi ON o.order_id = oi.order_id JOIN products p ON oi.product_id = p.product_id
WHERE o.status = 'Completed'
"""
