"""Small hand-built shop tables for golden tests, written as a source folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from tests.conftest import dec, ts
from tillroll import schemas

# Products of the golden daily-report case; product 4 has no category.
PRODUCTS = [
    (1, "Desk", "Furniture", dec(100)),
    (2, "Cable", "Electronics", dec(10)),
    (3, "Shirt", "Apparel", dec(20)),
    (4, "Unfiled", None, dec(5)),
]

# (order_id, order_date, status, total_amount, lines as (product_id, quantity, price_at_purchase))
ORDERS = [
    (1, "2024-01-01 09:00:00", "Completed", 230, [(1, 1, 100), (1, 1, 100), (2, 3, 30)]),
    (2, "2024-01-01 23:59:59", "Completed", 20, [(3, 1, 20)]),
    (3, "2024-01-02 00:00:00", "Completed", 120, [(1, 1, 100), (3, 1, 20)]),
    (4, "2024-01-03 12:00:00", "Completed", 20, [(4, 1, 5), (4, 1, 5), (2, 1, 10)]),
    (5, "2024-01-04 12:00:00", "Completed", None, [(4, 1, 5)]),
    (6, None, "Completed", 10, [(2, 1, 10)]),
    (7, "2024-01-05 12:00:00", "Pending", 10, [(2, 1, 10)]),
    (8, "2024-01-05 12:00:00", "completed", 10, [(2, 1, 10)]),
    (9, "2024-01-06 12:00:00", "Completed", 0, []),
    (10, "2024-01-07 12:00:00", "Completed", 7, [(99, 1, 7)]),
]


def write_golden_sources(spark: SparkSession, folder: str) -> str:
    """Write the golden shop tables as ``<table>.parquet`` under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    orders = [
        (oid, 1, ts(od) if od else None, st, dec(amt) if amt is not None else None, ts("2024-02-01 00:00:00"))
        for oid, od, st, amt, _ in ORDERS
    ]
    items = [(oid, pid, q, dec(p)) for oid, _, _, _, lines in ORDERS for pid, q, p in lines]
    tables = {
        "products": spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
        "store_orders": spark.createDataFrame(orders, schemas.STORE_ORDERS),
        "order_items": spark.createDataFrame(items, schemas.ORDER_ITEMS),
        "users": spark.createDataFrame([(1, "Test User", "user@example.invalid", ts("2023-01-01 00:00:00"))], schemas.USERS),
        "transactions": spark.createDataFrame([], schemas.TRANSACTIONS),
        "daily_sales_summary": spark.createDataFrame([], schemas.DAILY_SALES_SUMMARY),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
