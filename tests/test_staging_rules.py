"""Staging rules on small hand-made rows, including the awkward cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from strata.plans.staging import stage_customers, stage_order_items, stage_orders, stage_products
from strata.sources.feeds import CUSTOMER_FEED, ORDER_FEED, ORDER_LINE_FEED, PRODUCT_FEED

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 5)


def customers(spark):
    # Made-up customer rows for the test; the addresses are not real.
    rows = [
        (1, "  ada\tLOVELACE ", "ada@example.com", None, None, D1, None, D1, "f1"),
        (1, "Ada Lovelace", "ada@example.com", None, "UK", D1, "Premium", D2, "f2"),
        (2, "bob", "bob_at_example.com", None, "USA", D1, "Basic", D1, "f1"),
        (2, "Bob", "bob@example.com", None, "USA", D1, "Basic", D2, "f2"),
        (3, None, "nameless@example.com", None, "USA", D1, "Basic", D1, "f1"),
        (4, "Cy", "dup@example.com", None, "USA", dt.date(2024, 5, 1), "Basic", D1, "f1"),
        (5, "Di", "dup@example.com", None, "USA", dt.date(2024, 3, 1), "Basic", D1, "f1"),
        (6, "Ed", "ed@example.com\n", None, "USA", D1, "Basic", D1, "f1"),
    ]
    return spark.createDataFrame(rows, CUSTOMER_FEED)


def test_customers_follow_the_step_order(spark):
    got = {r["customer_id"]: r for r in stage_customers(customers(spark)).table.collect()}
    # Earliest landing wins before validation: 2's first row has a bad email, so 2 is lost.
    assert set(got) == {1, 5}
    assert got[1]["customer_name"] == "Ada Lovelace"
    assert got[1]["country"] == "Unknown" and got[1]["customer_segment"] == "Standard"


def test_customer_step_report_counts_each_step(spark):
    from strata.plans.staging import customer_step_report
    result = stage_customers(customers(spark), observe=True)
    result.table.write.format("noop").mode("overwrite").save()
    rows = customer_step_report(result)
    assert [r[1] for r in rows] == ["dedupe_id", "normalize_name", "drop_bad_email", "drop_missing",
                                    "fill_defaults", "dedupe_email"]
    assert rows[0][2:5] == (8, 6, 2)
    assert rows[-1][3] == 2
    assert rows[4][5] == 2


def test_items_drop_null_discount_and_orphans(spark):
    products = spark.createDataFrame(
        [(10, "widget", "Toys", Decimal("2.50"), Decimal("1.00"), True, D1, "p")], PRODUCT_FEED)
    cust = spark.createDataFrame([(1, "A", "a@example.com", None, "UK", D1, "Basic", D1, "c")], CUSTOMER_FEED)
    orders = spark.createDataFrame(
        [(100, 1, D1, "completed", "web", Decimal("5.00"), D1, "o"),
         (101, 1, D1, "Completed", "web", Decimal("5.00"), D1, "o")], ORDER_FEED)
    items = spark.createDataFrame(
        [(1, 100, 10, 3, Decimal("2.50"), Decimal("10.00"), D1, "i"),
         (2, 100, 10, 1, Decimal("2.50"), None, D1, "i"),
         (3, 101, 10, 1, Decimal("2.50"), Decimal("0.00"), D1, "i"),
         (4, 100, 9999, 1, Decimal("2.50"), Decimal("0.00"), D1, "i"),
         (5, 100, 10, 1, Decimal("0.01"), Decimal("50.00"), D1, "i")], ORDER_LINE_FEED)
    sc = stage_customers(cust).table
    sp = stage_products(products).table
    so = stage_orders(orders, sc).table
    assert [r["order_id"] for r in so.collect()] == [100]
    si = {r["order_item_id"]: r for r in stage_order_items(items, so, sp).table.collect()}
    assert set(si) == {1, 5}
    assert si[1]["line_total"] == Decimal("6.75")
    # 0.01 * 0.5 = 0.005 rounds half up to 0.01.
    assert si[5]["line_total"] == Decimal("0.01")
