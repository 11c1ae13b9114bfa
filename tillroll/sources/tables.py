"""Scanning the shop's tables with declared schemas.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files; Spark reads both).  Reading with a
declared schema keeps types fixed and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas


def table_path(source_dir: str, name: str) -> str:
    """Location of one table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one shop table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(source_dir, name))


CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class RetailSources:
    """The named tables of one source, read lazily on access.

    The source is a folder of ``<table>.parquet`` datasets, or
    ``catalog:<database>`` for tables registered in the session catalog -
    for instance the bucketed copies ``write_bucketed_tables`` makes, whose
    order_id joins need no shuffle.
    """

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        if self.source_dir.startswith(CATALOG_PREFIX):
            database = self.source_dir[len(CATALOG_PREFIX):]
            df = self.spark.table(f"{database}.{name}")
            return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields])
        return read_table(self.spark, self.source_dir, name)

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def store_orders(self) -> DataFrame:
        return self.table("store_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @property
    def daily_sales_summary(self) -> DataFrame:
        return self.table("daily_sales_summary")

    @property
    def product_prices(self) -> DataFrame:
        return self.table("product_prices")

    @property
    def order_changes(self) -> DataFrame:
        return self.table("order_changes")

    def register_views(self, names=tuple(schemas.TABLES)) -> None:
        """Expose tables as temp views so SQL jobs can name them as sources."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)


# Bucketing keys of the shop tables: orders and their lines share order_id,
# so the line-to-order join - in nearly every report - reads matching
# buckets side by side.
BUCKET_KEYS = {
    "store_orders": "order_id",
    "order_items": "order_id",
    "products": "product_id",
    "users": "user_id",
}


def write_bucketed_tables(
    spark: SparkSession, source_dir: str, database: str, path: str, buckets: int, tables=tuple(BUCKET_KEYS)
) -> str:
    """Copy tables of a source folder into catalog tables bucketed and sorted by their join key.

    Tables go to ``database`` with their files under ``path``; returns the
    source string (``catalog:<database>``) to pass to the jobs.  Choose
    ``buckets`` so one bucket of the largest table is a few hundred MB.
    """
    # The database folder goes under ``path`` too, not the session's default
    # warehouse folder, which may be local to the machine running the driver.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{path.rstrip('/')}/_database'")
    for name in tables:
        key = BUCKET_KEYS[name]
        (
            read_table(spark, source_dir, name)
            .write.mode("overwrite")
            .bucketBy(buckets, key)
            .sortBy(key)
            .option("path", f"{path.rstrip('/')}/{name}")
            .saveAsTable(f"{database}.{name}")
        )
    return CATALOG_PREFIX + database
