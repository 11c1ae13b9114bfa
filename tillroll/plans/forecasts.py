"""A forecast of daily revenue, tried on the last days of the history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import day_of, is_completed, sum_or_zero
from tillroll.sources.tables import RetailSources
from tillroll.sources.workspace import new_run_dir

#: Days forecast, and weeks of history that a weekday's forecast rests on.
HORIZON, WEEKS = 28, 8


def daily_revenue(orders: DataFrame) -> DataFrame:
    """``report_date`` and ``revenue`` of completed orders, from the first to the last such day without gaps."""
    completed = orders.where(is_completed() & F.col("order_date").isNotNull())
    found = completed.groupBy(day_of("order_date").alias("report_date")).agg(sum_or_zero("total_amount").alias("revenue"))
    ends = found.agg(F.min("report_date").alias("a"), F.max("report_date").alias("b")).where("a IS NOT NULL")
    calendar = ends.select(F.explode(F.sequence("a", "b")).alias("report_date"))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)")
    return calendar.join(found, "report_date", "left").select("report_date", revenue.alias("revenue"))


def weekday_forecast(history: DataFrame, begin: dt.date) -> DataFrame:
    """Forecast ``HORIZON`` days from ``begin`` on, from the days of ``history`` before it.

    A day's forecast is the mean of the latest ``WEEKS`` equal weekdays:
    averaging smooths single busy days, and so short a history follows the
    trend.  It is 0 without any such day, and never negative.
    """
    days = history.sparkSession.range(HORIZON).select(F.date_add(F.lit(begin), F.col("id").cast("int")).alias("report_date"))
    recent = history.where((F.col("report_date") < begin) & (F.col("report_date") >= begin - dt.timedelta(weeks=WEEKS)))
    means = recent.groupBy(F.weekday("report_date").alias("weekday")).agg(F.avg(F.col("revenue").cast("double")).alias("mean"))
    forecast = F.greatest(F.coalesce("mean", F.lit(0.0)), F.lit(0.0))
    return days.withColumn("weekday", F.weekday("report_date")).join(means, "weekday", "left").select("report_date", forecast.alias("forecast"))


def daily_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts for the next 28 days, and for the last 28 beside what came in.

    The trial forecasts use only the days before the trial.
    """
    path = new_run_dir(spark, "daily_revenue_forecast") + "/daily_revenue"
    daily_revenue(RetailSources(spark, source_dir).store_orders).write.parquet(path)
    history = spark.read.parquet(path)
    last = history.agg(F.max("report_date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "report_date date, actual decimal(28,2), forecast double")
    trial = weekday_forecast(history, last - dt.timedelta(days=HORIZON - 1))
    days = trial.unionAll(weekday_forecast(history, last + dt.timedelta(days=1)))
    # Trial days before the first order had no revenue.
    actual = F.when(F.col("report_date") <= last, F.coalesce("revenue", F.lit(0))).cast("decimal(28,2)")
    return days.join(history, "report_date", "left").select("report_date", actual.alias("actual"), "forecast")
