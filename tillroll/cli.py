"""Run one job from the command line (``spark-submit`` or ``python -m``).

    python -m tillroll.cli list
    python -m tillroll.cli run daily_sales_summary_etl --source s3a://shop/raw --output s3a://shop/out/daily
    python -m tillroll.cli run daily_sales_summary_etl --source s3a://shop/raw --target s3a://shop/reports/daily
    python -m tillroll.cli run category_sales_report --csv /data/transactions.csv --output /data/out/categories
    spark-submit --py-files tillroll.zip tillroll/cli.py run monthly_sales_summary --source /data/shop --show 20

``run`` builds the job's DataFrame from the source folder and either writes
it as Parquet to ``--output`` (replacing earlier output) or prints ``--show``
rows.  ``--target`` names the table that a job upserts into.  ``--csv`` reads
the transactions from a headed CSV instead of ``--source``.  If the result
lists failed checks, each is logged and the exit code is 1.  The session comes from ``SparkSession.builder.getOrCreate()``, so the
cluster settings of ``spark-submit`` apply.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import (
    approx,
    audits,
    baskets,
    customers,
    daily_report,
    exports,
    forecasts,
    order_changes,
    order_lines,
    price_history,
    publishing,
    revenue_series,
    sales,
    seed,
    transactions,
    validation,
)
from tillroll.sources.files import read_csv, write_parquet
from tillroll.sources.workspace import new_run_dir

log = logging.getLogger(__name__)

_MODULES = [
    daily_report, sales, customers, revenue_series, audits, validation, transactions,
    approx, baskets, exports, seed, order_changes, order_lines, price_history, publishing, forecasts,
]


def jobs() -> dict:
    """Every public job runnable from (spark, source_dir) alone, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "source_dir"] and rest_optional:
                found[name] = fn
    return found


def failed_checks(result: DataFrame) -> int:
    """Log every failed check of a result that lists checks; returns how many there are."""
    if "failed_check" in result.columns:
        result = result.where("failed_check IS NOT NULL").groupBy("failed_check").count().withColumn("passed", F.lit(False))
    if dict(result.dtypes).get("passed") != "boolean":
        return 0
    failed = result.where("NOT passed").collect()
    for row in failed:
        log.error("check failed: %s", row.asDict())
    return len(failed)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="folder holding <table>.parquet datasets")
    source.add_argument("--csv", help="headed CSV of transactions, for jobs that read only these")
    run.add_argument("--no-line-breaks", action="store_true", help="no quoted text in the CSV holds a line break, so many tasks can read one file")
    run.add_argument("--target", help="table that the job upserts into")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    job, options = available[args.job], {}
    if args.target:
        if "target_path" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} upserts into no table")
        options["target_path"] = args.target

    spark = SparkSession.builder.appName(f"tillroll {args.job}").getOrCreate()
    source = args.source
    if args.csv:
        source = new_run_dir(spark, "csv_source")
        write_parquet(read_csv(spark, args.csv, schemas.TRANSACTIONS, not args.no_line_breaks), f"{source}/transactions.parquet")
    result = job(spark, source, **options)
    if args.output:
        write_parquet(result, args.output)
        result = spark.read.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 1 if failed_checks(result) else 0


if __name__ == "__main__":
    sys.exit(main())
