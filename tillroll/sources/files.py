"""File sources and sinks: headed CSV and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamp text form: written with microseconds so a round trip keeps every
# timestamp exactly; on reading the fraction is optional, so exports that
# carry whole seconds ("2024-01-01 00:00:00") parse too.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Stands for an unquoted empty field while a CSV is parsed.
_NO_VALUE = "\x01no value\x01"

_CSV_OPTIONS = {
    "header": "true",
    # Quotes inside texts are doubled, as other readers expect.
    "escape": '"',
    # Keep leading and trailing spaces of strings ('Mouse ' stays 'Mouse ').
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV; with ``schema`` no inference pass is made.

    Without a schema Spark infers types from the text, which costs a full
    extra scan and may pick narrower types than the data needs; jobs pass
    their declared schema.

    Quoted text may hold line breaks, so one task reads a file whole.  With
    ``line_breaks=False`` the caller declares that none does, and Spark
    splits large files among tasks.
    """
    # An unquoted empty field is null and a quoted "" is an empty string.
    # Spark turns a field into null when it equals nullValue, and both kinds
    # of empty field would equal the default "", so the parser is told to
    # report unquoted empty fields as a string that no text holds.
    reader = spark.read.options(**_CSV_OPTIONS).option("nullValue", _NO_VALUE).option("multiLine", line_breaks)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).option("mode", "FAILFAST").csv(path)


def read_csv_leniently(spark: SparkSession, path: str, schema: T.StructType, malformed: str) -> DataFrame:
    """Read a headed CSV; lines that do not fit ``schema`` have their original text in the column ``malformed``.

    That column is null for all other lines.  Store the result before
    filtering on it: Spark parses only the columns that a query reads, and
    finds no fault in the others.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("nullValue", _NO_VALUE).option("multiLine", True)
    with_text = T.StructType([*schema.fields, T.StructField(malformed, T.StringType())])
    return reader.schema(with_text).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", malformed).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder with no index column, replacing earlier output.

    Nulls are written as empty fields and empty strings as a quoted ``""``,
    so a reader can tell the two apart.
    """
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet, replacing earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows as new files; existing files are never rewritten."""
    df.write.mode("append").parquet(path)
