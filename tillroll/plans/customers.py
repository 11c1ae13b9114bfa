"""Buyer-level reports: who buys, how often, how much, and since when.

Scale notes: one reseller account holds a large share of all orders, so
orders are aggregated per user (partial aggregation collapses the hot user
map-side) before anything is joined to ``users``.  Whole-population
orderings (the RFM quintiles) use the distributed numbering of
``operators.ordering`` rather than a window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import is_completed, month_of, seconds_between
from tillroll.operators.ordering import ntile_of, with_row_index
from tillroll.sources.tables import RetailSources


def users_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered users who never placed an order of any status."""
    s = RetailSources(spark, source_dir)
    buyers = s.store_orders.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return s.users.join(buyers, "user_id", "left_anti").select("user_id", "full_name", "email", "created_at")


def customer_order_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer: orders, completed orders, completed spend, first and last order time."""
    orders = RetailSources(spark, source_dir).store_orders.where(F.col("user_id").isNotNull())
    done = is_completed()
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(done).alias("completed_orders"),
        F.coalesce(F.sum(F.when(done, F.col("total_amount"))), F.lit(0)).cast("decimal(28,2)").alias("completed_spend"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
    )


def top_customers_by_spend(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` buyers with the highest completed spend (ties by user id)."""
    s = RetailSources(spark, source_dir)
    spend = (
        s.store_orders.where(is_completed() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("total_amount").cast("decimal(28,2)").alias("spend"), F.count(F.lit(1)).alias("orders"))
        .where(F.col("spend").isNotNull())
    )
    order = [F.desc("spend"), F.asc("user_id")]
    top = spend.orderBy(*order).limit(n)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "spend", "orders")
    return ranked.join(s.users.select("user_id", "full_name"), "user_id", "left").select(
        "rank", "user_id", "full_name", "spend", "orders"
    )


def first_order_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each buyer's earliest order (ties to the smaller order id), any status."""
    orders = RetailSources(spark, source_dir).store_orders.where(
        F.col("user_id").isNotNull() & F.col("order_date").isNotNull()
    )
    first = orders.groupBy("user_id").agg(
        F.min_by(
            F.struct("order_id", "order_date", "status"), F.struct("order_date", "order_id")
        ).alias("f")
    )
    return first.select("user_id", "f.order_id", "f.order_date", "f.status")


def _buyer_months(orders: DataFrame) -> DataFrame:
    return (
        orders.where(is_completed() & F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .select("user_id", month_of("order_date").alias("month"))
        .distinct()
    )


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: buyers, those who bought in an earlier month, and their rate."""
    months = _buyer_months(RetailSources(spark, source_dir).store_orders)
    first = months.groupBy("user_id").agg(F.min("month").alias("first_month"))
    return (
        months.join(first, "user_id")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("month") > F.col("first_month")).alias("returning"))
        .withColumn("rate", F.col("returning").cast("double") / F.col("buyers").cast("double"))
    )


def signup_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers and completed orders per sign-up month and order month."""
    s = RetailSources(spark, source_dir)
    per_user_month = (
        s.store_orders.where(is_completed() & F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("user_id", month_of("order_date").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    cohorts = s.users.where(F.col("created_at").isNotNull()).select(
        "user_id", month_of("created_at").alias("cohort_month")
    )
    return (
        per_user_month.join(cohorts, "user_id")
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").cast("bigint").alias("orders"))
    )


def rfm_measures(orders: DataFrame) -> DataFrame:
    """Per buyer with completed orders: last order time, order count, spend."""
    return (
        orders.where(is_completed() & F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("order_date").alias("last_order_at"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("monetary"),
        )
    )


def rfm_scores(measures: DataFrame, tiles: int = 5) -> DataFrame:
    """Score each measure 1..tiles by its quantile group (NTILE over the sorted buyers).

    The three measures are unpivoted into one long frame (measure, value)
    and numbered within each measure in a single distributed layout - one
    range partitioning and one checkpoint for all three orderings, ties by
    user id - then folded back to one row per buyer.
    """
    as_value = {
        # Seconds since the epoch of the zone-less time: no zone, no DST folds.
        "r": seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("last_order_at")).cast("decimal(38,2)"),
        "f": F.col("frequency").cast("decimal(38,2)"),
        "m": F.col("monetary").cast("decimal(38,2)"),
    }
    long = measures.select(
        "user_id",
        "last_order_at",
        "frequency",
        "monetary",
        F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in as_value.items()])).alias("e"),
    ).select("*", "e.measure", "e.value").drop("e")
    ranked = with_row_index(
        long, "pos", order=[F.col("value").asc(), F.col("user_id").asc()], within="measure", count_name="buyers"
    )
    scored = ranked.withColumn("tile", ntile_of(F.col("pos"), F.col("buyers"), tiles))
    return scored.groupBy("user_id").agg(
        F.first("last_order_at").alias("last_order_at"),
        F.first("frequency").alias("frequency"),
        F.first("monetary").alias("monetary"),
        *[F.max(F.when(F.col("measure") == k, F.col("tile"))).alias(f"{k}_score") for k in as_value],
    )


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and spend scores 1 to 5 for every buyer with completed orders."""
    return rfm_scores(rfm_measures(RetailSources(spark, source_dir).store_orders))


USERS_WITHOUT_ORDERS_SQL = """
SELECT user_id, full_name, email, created_at FROM users u
WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.user_id = u.user_id)
"""

CUSTOMER_ORDER_STATS_SQL = """
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE status = 'Completed') AS BIGINT) AS completed_orders,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE status = 'Completed'), 0) AS DECIMAL(28,2)) AS completed_spend,
       MIN(order_date) AS first_order_at, MAX(order_date) AS last_order_at
FROM store_orders WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_CUSTOMERS_BY_SPEND_SQL = """
WITH s AS (
    SELECT user_id, CAST(SUM(total_amount) AS DECIMAL(28,2)) AS spend, CAST(COUNT(*) AS BIGINT) AS orders
    FROM store_orders WHERE status = 'Completed' AND user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY spend DESC, user_id) AS INTEGER) AS rank, s.user_id, u.full_name, s.spend, s.orders
FROM s LEFT JOIN users u USING (user_id) WHERE s.spend IS NOT NULL ORDER BY rank LIMIT 10
"""

FIRST_ORDER_PER_USER_SQL = """
SELECT user_id, order_id, order_date, status FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS rn
    FROM store_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL) WHERE rn = 1
"""

REPEAT_CUSTOMER_RATE_SQL = """
WITH m AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM store_orders
    WHERE status = 'Completed' AND user_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT user_id, MIN(month) AS first_month FROM m GROUP BY user_id)
SELECT month, CAST(COUNT(*) AS BIGINT) AS buyers,
       CAST(COUNT(*) FILTER (WHERE month > first_month) AS BIGINT) AS returning,
       CAST(COUNT(*) FILTER (WHERE month > first_month) AS DOUBLE) / COUNT(*) AS rate
FROM m JOIN f USING (user_id) GROUP BY month
"""

SIGNUP_COHORT_ACTIVITY_SQL = """
SELECT CAST(date_trunc('month', u.created_at) AS DATE) AS cohort_month,
       CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       CAST(COUNT(DISTINCT o.user_id) AS BIGINT) AS buyers, CAST(COUNT(*) AS BIGINT) AS orders
FROM store_orders o JOIN users u USING (user_id)
WHERE o.status = 'Completed' AND u.created_at IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_RFM_SCORES_SQL = """
WITH m AS (
    SELECT user_id, MAX(order_date) AS last_order_at, CAST(COUNT(*) AS BIGINT) AS frequency,
           CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(28,2)) AS monetary
    FROM store_orders WHERE status = 'Completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY user_id)
SELECT user_id, last_order_at, frequency, monetary,
       CAST(NTILE(5) OVER (ORDER BY last_order_at, user_id) AS INTEGER) AS r_score,
       CAST(NTILE(5) OVER (ORDER BY frequency, user_id) AS INTEGER) AS f_score,
       CAST(NTILE(5) OVER (ORDER BY monetary, user_id) AS INTEGER) AS m_score
FROM m
"""


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer with two or more completed orders: the median days between consecutive orders.

    Orders of a buyer are numbered by (order_date, order_id) with the
    distributed numbering (a reseller with a large share of all orders is
    spread over many partitions, not one window task); consecutive orders
    meet through an equi-join on (user, position); the exact median of each
    buyer's gaps comes from a second numbering of the gaps - the middle one,
    or the mean of the middle two.
    """
    orders = (
        RetailSources(spark, source_dir)
        .store_orders.where(is_completed() & F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .select("user_id", "order_id", "order_date")
    )
    numbered = with_row_index(
        orders, "pos", order=[F.col("order_date").asc(), F.col("order_id").asc()], within="user_id", count_name="orders"
    )
    prev = numbered.select("user_id", (F.col("pos") + 1).alias("pos"), F.col("order_date").alias("prev_date"))
    gaps = numbered.join(prev, ["user_id", "pos"]).select(
        "user_id",
        "orders",
        (seconds_between(F.col("prev_date"), F.col("order_date")) / F.lit(86400.0)).alias("gap_days"),
        "pos",
    )
    ranked = with_row_index(
        gaps, "gpos", order=[F.col("gap_days").asc(), F.col("pos").asc()], within="user_id", count_name="gaps"
    )
    lower = F.floor((F.col("gaps") + 1) / 2)
    upper = F.ceil((F.col("gaps") + 1) / 2)
    return (
        ranked.where((F.col("gpos") == lower) | (F.col("gpos") == upper))
        .groupBy("user_id")
        .agg(F.first("orders").alias("orders"), F.avg("gap_days").alias("median_gap_days"))
    )


REPEAT_PURCHASE_INTERVAL_SQL = """
WITH o AS (
    SELECT user_id, order_date,
           LAG(order_date) OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS prev_date,
           COUNT(*) OVER (PARTITION BY user_id) AS orders
    FROM store_orders WHERE status = 'Completed' AND user_id IS NOT NULL AND order_date IS NOT NULL)
SELECT user_id, CAST(ANY_VALUE(orders) AS BIGINT) AS orders,
       MEDIAN(date_sub('second', prev_date, order_date) / 86400.0) AS median_gap_days
FROM o WHERE prev_date IS NOT NULL GROUP BY user_id
"""


def buyer_churn_months(spark: SparkSession, source_dir: str, quiet_months: int = 3) -> DataFrame:
    """Per month with completed orders: buyers, first-time buyers and buyers who lapse that month.

    A buyer lapses in month M when they bought in month M - ``quiet_months``
    and not again in the months after it up to and including M; each lapse
    is counted once, in the month it happens, and a buyer who later returns
    can lapse again.  The window per buyer holds one row per calendar month
    at most, however many orders the buyer has.
    """
    months = _buyer_months(RetailSources(spark, source_dir).store_orders)
    by_month = Window.partitionBy("user_id").orderBy("month")
    paired = months.select(
        "month", F.row_number().over(by_month).alias("pos"), F.lead("month").over(by_month).alias("next_month")
    )
    lapse_at = F.add_months(F.col("month"), quiet_months)
    lapses = (
        paired.where(F.col("next_month").isNull() | (F.col("next_month") > lapse_at))
        .groupBy(lapse_at.alias("month"))
        .agg(F.count(F.lit(1)).alias("lapsed"))
    )
    active = paired.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("pos") == 1).alias("new_buyers")
    )
    return active.join(lapses, "month", "left").select(
        "month", "buyers", "new_buyers", F.coalesce(F.col("lapsed"), F.lit(0)).alias("lapsed")
    )


BUYER_CHURN_MONTHS_SQL = """
WITH m AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM store_orders
    WHERE status = 'Completed' AND user_id IS NOT NULL AND order_date IS NOT NULL),
s AS (
    SELECT user_id, month,
           LEAD(month) OVER (PARTITION BY user_id ORDER BY month) AS next_month,
           ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY month) AS pos
    FROM m),
l AS (
    SELECT CAST(month + INTERVAL 3 MONTH AS DATE) AS month, COUNT(*) AS lapsed FROM s
    WHERE next_month IS NULL OR next_month > month + INTERVAL 3 MONTH GROUP BY 1),
a AS (SELECT month, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE pos = 1) AS new_buyers FROM s GROUP BY month)
SELECT a.month, CAST(a.buyers AS BIGINT) AS buyers, CAST(a.new_buyers AS BIGINT) AS new_buyers,
       CAST(COALESCE(l.lapsed, 0) AS BIGINT) AS lapsed
FROM a LEFT JOIN l USING (month)
"""


def buyer_reactivation_months(spark: SparkSession, source_dir: str, quiet_months: int = 3) -> DataFrame:
    """Per month with completed orders: buyers who return after ``quiet_months`` or more full months without any.

    Days away run from a buyer's last order before the gap to the first after
    it.  Orders are reduced to one row per buyer and month first, and the
    medians count equal numbers of days together, so neither grows with a busy buyer or month.
    """
    orders = RetailSources(spark, source_dir).store_orders.where(
        is_completed() & F.col("user_id").isNotNull() & F.col("order_date").isNotNull()
    )
    day = F.to_date("order_date")
    months = orders.groupBy("user_id", month_of("order_date").alias("month")).agg(F.min(day).alias("first"), F.max(day).alias("last"))
    by_month = Window.partitionBy("user_id").orderBy("month")
    away = F.datediff("first", F.lag("last").over(by_month))
    gap = F.months_between("month", F.lag("month").over(by_month)) > quiet_months
    return months.select("month", F.when(gap, away).alias("away")).groupBy("month").agg(
        F.count("away").alias("returning_buyers"),
        F.avg("away").alias("avg_days_away"),
        F.median("away").alias("median_days_away"),
    )


BUYER_REACTIVATION_MONTHS_SQL = """
WITH o AS (
    SELECT user_id, CAST(order_date AS DATE) AS day, date_trunc('month', order_date)::DATE AS month,
           LAG(CAST(order_date AS DATE)) OVER (PARTITION BY user_id ORDER BY order_date) AS before
    FROM store_orders WHERE status = 'Completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
), r AS (SELECT month, CASE WHEN date_diff('month', before, day) >= 4 THEN day - before END AS away FROM o)
SELECT month, CAST(COUNT(away) AS BIGINT) AS returning_buyers, AVG(away) AS avg_days_away,
       CAST(MEDIAN(away) AS DOUBLE) AS median_days_away
FROM r GROUP BY month
"""


def active_buyers_trailing(spark: SparkSession, source_dir: str, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per calendar day: different buyers in the periods of so many days that end with it.

    A purchase keeps its buyer active until the period runs out or the next
    purchase takes over, so stretches of one buyer never overlap.  Counting
    where stretches begin and end per day, and adding up along the calendar,
    gives distinct buyers without repeating a purchase for every day it counts on.
    """
    orders = RetailSources(spark, source_dir).store_orders.where(
        is_completed() & F.col("user_id").isNotNull() & F.col("order_date").isNotNull()
    )
    days = orders.select("user_id", F.to_date("order_date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    stretches = days.select("day", *(F.least(F.date_add("day", n), following).alias(f"until_{n}") for n in periods))
    events = [F.struct(F.col("day").alias("day"), *(F.lit(1).alias(f"n_{n}") for n in periods))]
    for period in periods:
        changes = (F.lit(-1 if n == period else 0).alias(f"n_{n}") for n in periods)
        events.append(F.struct(F.col(f"until_{period}").alias("day"), *changes))
    counts = stretches.select(F.inline(F.array(*events))).groupBy("day").agg(*(F.sum(f"n_{n}").alias(f"n_{n}") for n in periods))
    # From here on there is one row per calendar day.
    ends = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL")
    calendar = ends.select(F.explode(F.sequence("a", "b")).alias("day")).join(counts, "day", "left")
    so_far = Window.orderBy("day")
    return calendar.select(
        F.col("day").alias("report_date"), *(F.coalesce(F.sum(f"n_{n}").over(so_far), F.lit(0)).alias(f"buyers_{n}") for n in periods)
    )


ACTIVE_BUYERS_TRAILING_SQL = """
WITH o AS (
    SELECT DISTINCT user_id, CAST(order_date AS DATE) AS day FROM store_orders
    WHERE status = 'Completed' AND user_id IS NOT NULL AND order_date IS NOT NULL
), c AS (SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS d FROM o)
SELECT d AS report_date,
       CAST(COUNT(DISTINCT user_id) FILTER (day = d) AS BIGINT) AS buyers_1,
       CAST(COUNT(DISTINCT user_id) FILTER (day > d - 7) AS BIGINT) AS buyers_7,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS buyers_30
FROM c LEFT JOIN o ON day <= d AND day > d - 30 GROUP BY d
"""
