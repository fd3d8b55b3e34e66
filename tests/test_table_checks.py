"""Checks of written tables count every kind of bad row; all rows here are made up."""

from __future__ import annotations

import datetime as dt

from strata.jobs import quality
from strata.plans import checks

DAY = dt.date(2024, 5, 1)


def _tables(spark):
    customers = spark.createDataFrame(
        [(1, "Ann", "a@example.com", "FR", "Basic", DAY), (2, None, "a@example.com", "FR", "Basic", DAY), (None, "Cy" * 101, "no address", "FR", "Basic", None)],
        "customer_id bigint, customer_name string, email string, country string, customer_segment string, signup_date date")
    products = spark.createDataFrame([(7, "Pen", "Books", -1.0, 1.0), (7, "Pot", "Garden", 2.0, None)],
                                     "product_id bigint, product_name string, category string, price double, cost double")
    orders = spark.createDataFrame(
        [(10, 1, DAY - dt.timedelta(1), "completed", 5.0), (10, 3, DAY, "lost", -5.0), (11, None, DAY, None, 1.0), (12, 2, DAY, "pending", 1.0)],
        "order_id bigint, customer_id bigint, order_date date, order_status string, total_amount double")
    items = spark.createDataFrame([(100, 10, 7, 1, 1.0, 0.0), (101, 99, 7, 0, -1.0, 101.0), (102, None, 8, 1, 1.0, None)],
                                  "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price double, discount_percent double")
    return customers, products, orders, items


def test_staged_checks_count_bad_rows(spark):
    found = {r.check_name: r.failed_rows for r in checks.staged_checks(*_tables(spark)).collect()}
    assert found == {
        "duplicate_customer_id": 1, "duplicate_email": 1, "invalid_email": 1, "null_customer_name": 1, "negative_price": 1, "negative_cost": 0,
        "category_domain": 1, "orphan_order_customer": 2, "order_before_signup": 1, "status_domain": 2, "orphan_item_order": 2,
        "orphan_item_product": 1, "discount_out_of_range": 1}


def test_contract_checks_count_bad_rows(spark):
    found = {(r.table_name, r.constraint_name): r.violations for r in checks.contract_checks(*_tables(spark)).collect()}
    assert {k: n for k, n in found.items() if n} == {
        ("customers", "pk"): 2, ("customers", "unique_email"): 1, ("customers", "not_null"): 2, ("customers", "len_customer_name"): 1,
        ("products", "pk"): 1, ("products", "not_null"): 1, ("products", "price_nonneg"): 1,
        ("orders", "pk"): 1, ("orders", "not_null"): 1, ("orders", "fk_customer"): 2, ("orders", "amount_nonneg"): 1,
        ("order_items", "not_null"): 1, ("order_items", "fk_order"): 2, ("order_items", "fk_product"): 1, ("order_items", "quantity_pos"): 1,
        ("order_items", "price_nonneg"): 1, ("order_items", "discount_range"): 1}
    assert len(found) == 24


def test_checks_of_empty_tables_find_nothing(spark):
    empty = [df.limit(0) for df in _tables(spark)]
    assert all(r.passed for r in checks.staged_checks(*empty).collect() + checks.contract_checks(*empty).collect())


def test_buyers_have_one_sketch_a_month(spark, tiny, capsys):
    quality.approx_distinct_customers(spark, tiny).explain()
    sketches = [line for line in capsys.readouterr().out.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("customer_id" in line.split("functions=")[0] for line in sketches)
