"""Golden cases of the account audits on rows built here."""

from __future__ import annotations

import pytest

from tests.conftest import ts
from tillroll import schemas
from tillroll.plans.audits import duplicate_user_emails, signups_after_first_order, status_spelling_repair


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("accounts")
    # Made-up accounts and addresses for the test; the domain is reserved.
    users = [
        (1, "Ana", "ana@example.invalid", ts("2024-01-10 00:00:00")),
        (2, "ANA", " Ana@Example.invalid", ts("2024-01-01 00:00:00")),
        (3, "Bo", "bo@example.invalid", None),
        (4, "Cy", None, ts("2024-03-01 00:00:00")),
        (5, "Dee", "ANA@EXAMPLE.INVALID  ", ts("2024-02-01 00:00:00")),
    ]
    orders = [
        (10, 1, ts("2024-01-05 08:00:00"), "Completed", None, ts("2024-01-05 09:00:00")),
        (11, 1, ts("2024-02-01 08:00:00"), "completed", None, ts("2024-02-01 09:00:00")),
        (12, 2, ts("2024-01-02 00:00:00"), " Completed", None, ts("2024-01-02 00:00:00")),
        (13, 3, ts("2024-01-02 00:00:00"), None, None, ts("2024-01-02 00:00:00")),
        (14, 4, ts("2024-02-29 23:59:59"), "Completed", None, ts("2024-03-01 00:00:00")),
        (15, None, ts("2023-01-01 00:00:00"), "Pending", None, ts("2023-01-01 00:00:00")),
    ]
    spark.createDataFrame(users, schemas.USERS).write.parquet(str(folder / "users.parquet"))
    spark.createDataFrame(orders, schemas.STORE_ORDERS).write.parquet(str(folder / "store_orders.parquet"))
    return str(folder)


def test_shared_emails_after_trim_and_case(spark, shop):
    got = sorted(tuple(r) for r in duplicate_user_emails(spark, shop).collect())
    assert got == [
        ("ana@example.invalid", 1, "ana@example.invalid", 3),
        ("ana@example.invalid", 2, " Ana@Example.invalid", 3),
        ("ana@example.invalid", 5, "ANA@EXAMPLE.INVALID  ", 3),
    ]


def test_signups_after_first_order(spark, shop):
    got = sorted(tuple(r) for r in signups_after_first_order(spark, shop).collect())
    assert got == [
        (1, ts("2024-01-10 00:00:00"), ts("2024-01-05 08:00:00"), 4 * 86400 + 16 * 3600),
        (4, ts("2024-03-01 00:00:00"), ts("2024-02-29 23:59:59"), 1),
    ]


def test_status_repair_counts(spark, shop):
    got = {r.status: (r.normalized, r.orders, r.counted_now, r.counted_after_repair)
           for r in status_spelling_repair(spark, shop).collect()}
    assert got == {
        "Completed": ("completed", 2, True, True),
        "completed": ("completed", 1, False, True),
        " Completed": ("completed", 1, False, True),
        None: (None, 1, False, False),
        "Pending": ("pending", 1, False, False),
    }
