"""JDBC: load tables into a relational database and read query results back.

Connection settings come from the session configuration:

* ``tillroll.jdbc.url``    - JDBC URL (default: an in-process Derby database
                             private to this Spark application)
* ``tillroll.jdbc.driver`` - driver class (default: Derby's embedded driver)
* ``tillroll.jdbc.user`` / ``tillroll.jdbc.password`` - optional credentials

The in-process default only works where all tasks share one JVM (local
mode); on a cluster, point the URL at a database server the executors reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def connection_options(spark: SparkSession) -> dict[str, str]:
    """JDBC options from the session configuration."""
    url = spark.conf.get("tillroll.jdbc.url", None)
    if not url:
        url = f"jdbc:derby:memory:tillroll_{uuid.uuid4().hex[:12]};create=true"
        spark.conf.set("tillroll.jdbc.url", url)
    opts = {"url": url, "driver": spark.conf.get("tillroll.jdbc.driver", DERBY_DRIVER)}
    for k in ("user", "password"):
        v = spark.conf.get(f"tillroll.jdbc.{k}", None)
        if v:
            opts[k] = v
    return opts


def load_table(df: DataFrame, table: str, options: dict[str, str]) -> None:
    """Create ``table`` in the database from ``df`` (replacing it), in batched inserts.

    Spark maps strings to the database's large text type (CLOB on Derby),
    which is the one type its null binding accepts there; queries compare
    such columns after a CAST to VARCHAR.
    """
    writer = df.write.format("jdbc").options(**options).option("dbtable", table).option("batchsize", 10000)
    writer.mode("overwrite").save()


# A query every Derby database answers with one row; other databases need
# their own (``SELECT 1`` on most).
DERBY_PROBE = "SELECT 1 AS x FROM SYSIBM.SYSDUMMY1"


def execute_statement(
    spark: SparkSession, statement: str, options: dict[str, str], probe: str = DERBY_PROBE
) -> None:
    """Run one DDL or DML statement in the database.

    Spark's JDBC source runs ``sessionInitStatement`` on the connection it
    opens before reading, so a read of a trivial ``probe`` query executes the
    statement without any driver-side connection code.
    """
    (
        spark.read.format("jdbc")
        .options(**options)
        .option("sessionInitStatement", statement)
        .option("query", probe)
        .load()
        .collect()
    )


def read_query(
    spark: SparkSession,
    query: str,
    options: dict[str, str],
    partition_column: str | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Run ``query`` in the database and load its result.

    With ``partition_column`` (numeric) the result is read by
    ``num_partitions`` tasks in parallel, each fetching one key range.
    """
    def reader():
        # DataFrameReader options mutate the reader, so take a new one per read.
        return spark.read.format("jdbc").options(**options).option("preferTimestampNTZ", "true")

    if partition_column and num_partitions > 1:
        bounds = (
            reader().option("query", f'SELECT MIN("{partition_column}") AS lo, MAX("{partition_column}") AS hi FROM ({query}) b')
            .load()
            .first()
        )
        if bounds is not None and bounds[0] is not None:
            return (
                reader()
                .option("dbtable", f"({query}) q")
                .option("partitionColumn", partition_column)
                .option("lowerBound", int(bounds[0]))
                .option("upperBound", int(bounds[1]) + 1)
                .option("numPartitions", num_partitions)
                .load()
            )
    return reader().option("query", query).load()


def merge_statement(table: str, staging: str, key: list[str], columns: list[str]) -> str:
    """SQL:2003 MERGE of ``staging`` into ``table`` by ``key`` (Derby, DB2, Oracle, SQL Server).

    Matched rows get every non-key column from the staging row; unmatched
    staging rows are inserted; target rows without a staging row stay.
    """
    q = [f'"{c}"' for c in columns]
    on = " AND ".join(f't."{k}" = s."{k}"' for k in key)
    sets = ", ".join(f'"{c}" = s."{c}"' for c in columns if c not in key)
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(q)}) VALUES ({', '.join('s.' + c for c in q)})"
    )


def postgres_upsert_statement(table: str, staging: str, key: list[str], columns: list[str]) -> str:
    """PostgreSQL form of the same upsert (INSERT ... ON CONFLICT); needs a unique index on ``key``."""
    q = ", ".join(f'"{c}"' for c in columns)
    keys = ", ".join(f'"{k}"' for k in key)
    sets = ", ".join(f'"{c}" = EXCLUDED."{c}"' for c in columns if c not in key)
    return f"INSERT INTO {table} ({q}) SELECT {q} FROM {staging} ON CONFLICT ({keys}) DO UPDATE SET {sets}"


def upsert_table(
    df: DataFrame,
    table: str,
    key: list[str] | str,
    options: dict[str, str],
    statement=merge_statement,
    probe: str = DERBY_PROBE,
) -> None:
    """Upsert ``df`` into the database table ``table`` by ``key``.

    The rows are bulk-loaded into a staging table by Spark's parallel JDBC
    writer, then one set-based statement merges them, so the database
    applies the batch as a single statement rather than a round trip per
    row.  ``statement`` builds that SQL (``merge_statement`` by default,
    ``postgres_upsert_statement`` for PostgreSQL).  An empty batch changes
    nothing.
    """
    key = [key] if isinstance(key, str) else list(key)
    if df.isEmpty():
        return
    staging = f"{table}_staging"
    load_table(df, staging, options)
    execute_statement(df.sparkSession, statement(table, staging, key, df.columns), options, probe)
