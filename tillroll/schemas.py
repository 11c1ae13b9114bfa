"""Declared schemas of the shop's tables.

Jobs read their inputs with these schemas instead of trusting whatever a
file happens to carry, so a column that changes type upstream fails the read
instead of silently changing a report.  Timestamps carry no zone
(``TIMESTAMP_NTZ``); money is ``DECIMAL(18,2)`` so sums do not depend on the
order of addition.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", MONEY),
])

STORE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("updated_at", T.TimestampNTZType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price_at_purchase", MONEY),
])

TRANSACTIONS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
])

DAILY_SALES_SUMMARY = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("total_revenue", MONEY_SUM),
    T.StructField("total_orders", T.LongType()),
    T.StructField("top_selling_category", T.StringType()),
])

PRODUCT_PRICES = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("price", MONEY),
    T.StructField("valid_from", T.TimestampNTZType()),
])

ORDER_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("changed_at", T.TimestampNTZType()),
])

CHECK_RESULTS = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("check", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("info", T.StringType()),
])

TABLES = {
    "users": USERS,
    "products": PRODUCTS,
    "store_orders": STORE_ORDERS,
    "order_items": ORDER_ITEMS,
    "transactions": TRANSACTIONS,
    "daily_sales_summary": DAILY_SALES_SUMMARY,
    "product_prices": PRODUCT_PRICES,
    "order_changes": ORDER_CHANGES,
}
