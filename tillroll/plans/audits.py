"""Integrity audits: rows the reports silently drop or double count.

Each job answers one question a data team asks before trusting the daily
report: which lines name orders or products that do not exist, which orders
have no lines, which rows were delivered twice, which status spellings the
exact ``Completed`` filter misses, and where stored totals disagree with
their lines.

Scale notes: joins against ``store_orders`` use the unique ``order_id`` on
one side; lookups on ``product_id`` (a best seller holds a large share of
lines) go through the skew-safe joins of ``operators.joins`` or aggregate
per product before joining, so no task receives a hot product's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import month_of, seconds_between, trimmed_lower
from tillroll.operators.joins import anti_join_unique, lookup_join
from tillroll.operators.merge import append_with_keys, update_by_key
from tillroll.sources.tables import RetailSources
from tillroll.sources.workspace import replace_table, restore_replaced


def category_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog categories spelled more than one way, ignoring case and outer spaces."""
    products = RetailSources(spark, source_dir).products
    spellings = (
        products.where(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("products"))
        .withColumn("normalized", trimmed_lower("spelling"))
    )
    variants = (
        spellings.groupBy("normalized").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("normalized")
    )
    return spellings.join(variants, "normalized").select("normalized", "spelling", "products")


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order id missing from store_orders: its lines and their subtotal sum.

    Lines are summed per order first (a partially aggregated shuffle), so
    the anti-join sees one row per order id however many lines it has.
    """
    s = RetailSources(spark, source_dir)
    totals = line_totals(s.order_items).select("order_id", "line_count", "lines_total")
    return totals.join(s.store_orders.select("order_id"), "order_id", "left_anti")


def unknown_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product id missing from the catalog: its lines and distinct orders.

    Lines are first collapsed to one row per (order, product) with a line
    count, so the skew-safe anti-join sees distinct rows and each row left
    over is one distinct order of its product.
    """
    s = RetailSources(spark, source_dir)
    per_order = s.order_items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    unknown = anti_join_unique(per_order, s.products, "product_id", key_source=s.order_items.select("product_id"))
    return unknown.groupBy("product_id").agg(
        F.sum("n").alias("line_count"), F.count(F.lit(1)).alias("order_count")
    )


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with no order_items row at all."""
    s = RetailSources(spark, source_dir)
    with_lines = s.order_items.select("order_id").distinct()
    return (
        s.store_orders.join(with_lines, "order_id", "left_anti")
        .select("order_id", "status", "order_date", "total_amount")
    )


def duplicate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines occurring more than once with identical values (nulls equal)."""
    items = RetailSources(spark, source_dir).order_items
    cols = ["order_id", "product_id", "quantity", "price_at_purchase"]
    return items.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def status_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw status spelling with its order count and whether it counts as completed."""
    orders = RetailSources(spark, source_dir).store_orders
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders")).select(
        "status", "orders", F.coalesce(F.col("status") == "Completed", F.lit(False)).alias("counted_as_completed")
    )


def line_totals(items: DataFrame) -> DataFrame:
    """Per order id in the line table: lines, subtotal sum and units."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("price_at_purchase").cast("decimal(28,2)").alias("lines_total"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def order_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order that has lines: line count, subtotal sum and units."""
    return line_totals(RetailSources(spark, source_dir).order_items)


def order_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose stored total is null or differs from the sum of their lines."""
    s = RetailSources(spark, source_dir)
    totals = line_totals(s.order_items).select("order_id", "lines_total")
    joined = s.store_orders.select("order_id", "total_amount").join(totals, "order_id", "left").withColumn(
        "lines_total", F.coalesce(F.col("lines_total"), F.lit(0).cast("decimal(28,2)"))
    )
    return joined.where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_total"))).select(
        "order_id",
        "total_amount",
        "lines_total",
        (F.col("total_amount") - F.col("lines_total")).cast("decimal(29,2)").alias("difference"),
    )


def line_subtotal_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of catalog products whose subtotal is not unit price times quantity, one row per line."""
    s = RetailSources(spark, source_dir)
    priced = lookup_join(
        s.order_items,
        s.products.select("product_id", "price"),
        "product_id",
        key_source=s.order_items.select("product_id"),
    ).withColumn("expected", (F.col("price") * F.col("quantity")).cast("decimal(29,2)"))
    bad = ~F.col("expected").eqNullSafe(F.col("price_at_purchase")) | F.col("expected").isNull()
    return priced.where(bad).select(
        "order_id", "product_id", "quantity", "price_at_purchase", "expected"
    )


def late_order_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose row changed more than a day (86,400 s) after the order was placed."""
    orders = RetailSources(spark, source_dir).store_orders
    late = orders.where(
        F.col("order_date").isNotNull()
        & (F.col("updated_at") > F.col("order_date") + F.expr("INTERVAL 86400 SECONDS"))
    )
    return late.select(
        "order_id",
        "order_date",
        "updated_at",
        "status",
        seconds_between(F.col("order_date"), F.col("updated_at")).alias("delay_seconds"),
    )


def filled_order_totals(orders: DataFrame, items: DataFrame, null_if_any_null: bool = False) -> DataFrame:
    """Orders with total_amount set to the sum of their lines, where they have lines.

    Null subtotals are skipped and an all-null sum is written as null; with
    ``null_if_any_null`` one null subtotal makes the total null.  Orders
    without lines keep their total; lines of unknown orders change nothing.
    Idempotent.
    """
    total = F.sum("price_at_purchase")
    if null_if_any_null:
        total = F.when(F.count_if(F.col("price_at_purchase").isNull()) > 0, F.lit(None)).otherwise(total)
    sums = items.groupBy("order_id").agg(total.cast("decimal(18,2)").alias("total_amount"))
    return update_by_key(orders, sums, "order_id", ["total_amount"])


def fill_order_totals_table(
    spark: SparkSession, orders_path: str, items: DataFrame, null_if_any_null: bool = False
) -> DataFrame:
    """Rewrite the orders table at ``orders_path`` with totals filled from ``items``.

    The table is replaced as one unit; no order is inserted.
    """
    restore_replaced(spark, orders_path)
    orders = spark.read.parquet(orders_path)
    replace_table(filled_order_totals(orders, items, null_if_any_null), orders_path)
    return spark.read.parquet(orders_path)


CATEGORY_SPELLING_VARIANTS_SQL = """
WITH s AS (
    SELECT category AS spelling, CAST(COUNT(*) AS BIGINT) AS products,
           lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS normalized
    FROM products WHERE category IS NOT NULL GROUP BY category)
SELECT normalized, spelling, products FROM s
WHERE normalized IN (SELECT normalized FROM s GROUP BY normalized HAVING COUNT(*) >= 2)
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS line_count, CAST(SUM(price_at_purchase) AS DECIMAL(28,2)) AS lines_total
FROM order_items WHERE order_id NOT IN (SELECT order_id FROM store_orders)
GROUP BY order_id
"""

UNKNOWN_PRODUCT_LINES_SQL = """
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS line_count, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM order_items WHERE product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, status, order_date, total_amount FROM store_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""

DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, product_id, quantity, price_at_purchase, CAST(COUNT(*) AS BIGINT) AS copies
FROM order_items GROUP BY ALL HAVING COUNT(*) > 1
"""

STATUS_VALUE_PROFILE_SQL = """
SELECT status, CAST(COUNT(*) AS BIGINT) AS orders, COALESCE(status = 'Completed', false) AS counted_as_completed
FROM store_orders GROUP BY status
"""

ORDER_LINE_TOTALS_SQL = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(price_at_purchase) AS DECIMAL(28,2)) AS lines_total, CAST(SUM(quantity) AS BIGINT) AS units
FROM order_items GROUP BY order_id
"""

ORDER_TOTAL_MISMATCHES_SQL = """
WITH t AS (SELECT order_id, SUM(price_at_purchase) AS s FROM order_items GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(COALESCE(t.s, 0) AS DECIMAL(28,2)) AS lines_total,
       CAST(o.total_amount - COALESCE(t.s, 0) AS DECIMAL(29,2)) AS difference
FROM store_orders o LEFT JOIN t USING (order_id)
WHERE o.total_amount IS NULL OR o.total_amount <> COALESCE(t.s, 0)
"""

LINE_SUBTOTAL_CHECK_SQL = """
SELECT i.order_id, i.product_id, i.quantity, i.price_at_purchase,
       CAST(p.price * i.quantity AS DECIMAL(29,2)) AS expected
FROM order_items i JOIN products p USING (product_id)
WHERE p.price * i.quantity IS NULL OR i.price_at_purchase IS NULL OR p.price * i.quantity <> i.price_at_purchase
"""

LATE_ORDER_UPDATES_SQL = """
SELECT order_id, order_date, updated_at, status,
       CAST(date_sub('second', order_date, updated_at) AS BIGINT) AS delay_seconds
FROM store_orders
WHERE order_date IS NOT NULL AND updated_at > order_date + INTERVAL 86400 SECOND
"""


def resubmit_cancelled_orders(spark: SparkSession, orders_path: str) -> DataFrame:
    """Append every exactly-'Cancelled' order again under a new dense order id.

    New ids are M+1 .. M+n above the table's current maximum M; the old id
    is kept as ``source_order_id``.  Existing orders stay unchanged.
    Returns the appended rows.
    """
    orders = spark.read.parquet(orders_path)
    batch = orders.where(F.col("status") == "Cancelled")
    keyed = append_with_keys(batch, orders_path, "order_id", source_key="source_order_id")
    return keyed.select(
        "order_id", "source_order_id", "user_id", "order_date", "status", "total_amount", "updated_at"
    )


def status_spelling_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw status spelling, its repaired form, and whether repair makes it count as completed.

    The report counts only the exact value 'Completed'; this shows how many
    orders a trim-and-lower-case repair would move into the report.
    """
    orders = RetailSources(spark, source_dir).store_orders
    return (
        orders.groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            "status",
            trimmed_lower("status").alias("normalized"),
            "orders",
            F.coalesce(F.col("status") == "Completed", F.lit(False)).alias("counted_now"),
            F.coalesce(trimmed_lower("status") == "completed", F.lit(False)).alias("counted_after_repair"),
        )
    )


def duplicate_user_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose email, trimmed and lower-cased, is shared with another account.

    One row per account in such a group, with the group's size.  Group
    sizes are counted first, then attached to the accounts through the
    skew-safe lookup join, so a placeholder address shared by many accounts
    does not land in one task.
    """
    users = RetailSources(spark, source_dir).users.where(F.col("email").isNotNull())
    keyed = users.select("user_id", "email", trimmed_lower("email").alias("normalized_email"))
    shared = (
        keyed.groupBy("normalized_email").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= 2)
    )
    return lookup_join(keyed, shared, "normalized_email").select("normalized_email", "user_id", "email", "accounts")


def signups_after_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose sign-up time is later than their first order of any status."""
    s = RetailSources(spark, source_dir)
    first = (
        s.store_orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("user_id")
        .agg(F.min("order_date").alias("first_order_at"))
    )
    return (
        s.users.where(F.col("created_at").isNotNull())
        .join(first, "user_id")
        .where(F.col("created_at") > F.col("first_order_at"))
        .select(
            "user_id",
            "created_at",
            "first_order_at",
            seconds_between(F.col("first_order_at"), F.col("created_at")).alias("gap_seconds"),
        )
    )


STATUS_SPELLING_REPAIR_SQL = """
SELECT status, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS normalized, CAST(COUNT(*) AS BIGINT) AS orders,
       COALESCE(status = 'Completed', false) AS counted_now,
       COALESCE(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'completed', false) AS counted_after_repair
FROM store_orders GROUP BY status
"""

DUPLICATE_USER_EMAILS_SQL = """
WITH k AS (SELECT user_id, email, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS normalized_email
           FROM users WHERE email IS NOT NULL),
g AS (SELECT normalized_email, CAST(COUNT(*) AS BIGINT) AS accounts FROM k GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT k.normalized_email, k.user_id, k.email, g.accounts FROM k JOIN g USING (normalized_email)
"""

SIGNUPS_AFTER_FIRST_ORDER_SQL = """
WITH f AS (SELECT user_id, MIN(order_date) AS first_order_at FROM store_orders
           WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.created_at, f.first_order_at,
       CAST(date_sub('second', f.first_order_at, u.created_at) AS BIGINT) AS gap_seconds
FROM users u JOIN f USING (user_id) WHERE u.created_at IS NOT NULL AND u.created_at > f.first_order_at
"""


def _cents(col: str):
    return F.round(F.col(col), 2).cast("decimal(20,2)")


def product_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog product and order month: lines whose unit price differs from the catalog.

    Considered lines: order lines of orders with an order date, quantity
    above 0, a subtotal and a catalog price.  A line drifts when its
    subtotal is not catalog price x quantity.  Reported per (product, month)
    with at least one drifting line: considered lines, drifting lines, the
    mean of (unit price paid - catalog price) over drifting lines, and the
    lowest and highest unit price paid on them, in money rounded to cents.

    Lines are counted per (product, month, quantity, subtotal) before the
    catalog join, so each product meets the catalog once per distinct price
    point rather than once per line.
    """
    s = RetailSources(spark, source_dir)
    dated = s.store_orders.where(F.col("order_date").isNotNull()).select("order_id", month_of("order_date").alias("month"))
    points = (
        s.order_items.where((F.col("quantity") > 0) & F.col("price_at_purchase").isNotNull())
        .join(dated, "order_id")
        .groupBy("product_id", "month", "quantity", "price_at_purchase")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    priced = points.join(s.products.where(F.col("price").isNotNull()).select("product_id", "price"), "product_id")
    unit_paid = F.col("price_at_purchase").cast("double") / F.col("quantity")
    drifts = F.col("price_at_purchase") != F.col("price") * F.col("quantity")
    out = priced.groupBy("product_id", "month").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(drifts, F.col("n")).otherwise(F.lit(0))).alias("drifted_lines"),
        (F.sum(F.when(drifts, F.col("n") * (unit_paid - F.col("price").cast("double"))))
         / F.sum(F.when(drifts, F.col("n")))).alias("avg_drift"),
        F.min(F.when(drifts, unit_paid)).alias("min_paid"),
        F.max(F.when(drifts, unit_paid)).alias("max_paid"),
    )
    return out.where(F.col("drifted_lines") > 0).select(
        "product_id", "month", "lines", "drifted_lines",
        _cents("avg_drift").alias("avg_unit_drift"),
        _cents("min_paid").alias("min_unit_paid"),
        _cents("max_paid").alias("max_unit_paid"),
    )


PRODUCT_PRICE_DRIFT_SQL = """
WITH l AS (
    SELECT i.product_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
           CAST(i.price_at_purchase AS DOUBLE) / i.quantity AS unit_paid,
           CAST(i.price_at_purchase AS DOUBLE) / i.quantity - CAST(p.price AS DOUBLE) AS drift,
           i.price_at_purchase <> p.price * i.quantity AS drifts
    FROM order_items i JOIN store_orders o USING (order_id) JOIN products p USING (product_id)
    WHERE o.order_date IS NOT NULL AND i.quantity > 0 AND i.price_at_purchase IS NOT NULL AND p.price IS NOT NULL)
SELECT product_id, month, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE drifts) AS BIGINT) AS drifted_lines,
       CAST(ROUND(AVG(drift) FILTER (WHERE drifts), 2) AS DECIMAL(20,2)) AS avg_unit_drift,
       CAST(ROUND(MIN(unit_paid) FILTER (WHERE drifts), 2) AS DECIMAL(20,2)) AS min_unit_paid,
       CAST(ROUND(MAX(unit_paid) FILTER (WHERE drifts), 2) AS DECIMAL(20,2)) AS max_unit_paid
FROM l GROUP BY product_id, month HAVING COUNT(*) FILTER (WHERE drifts) > 0
"""
