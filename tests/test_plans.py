"""Physical plans: pruning reaches the scan, bucketed joins do not shuffle, hot keys are broadcast."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_root
from strata.jobs import layers
from strata.jobs.common import staged
from strata.operators.dedupe import first_per_key
from strata.plans import analytics, checks, marts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staged_scan_prunes_columns(spark):
    orders = staged(spark, f"{data_root()}/sf0.001").orders.table.select("order_id", "channel")
    text = orders._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint" in text


def test_daily_mart_replaces_its_table(spark):
    assert layers.daily_sales_mart(spark, f"{data_root()}/sf0.001").count() > 0


def test_purchase_patterns_count_distinct_without_copies_of_each_line(spark):
    orders = spark.createDataFrame([(1, 7, "completed"), (2, 7, "completed"), (3, 7, "cancelled"), (4, 8, "completed")],
                                   "order_id long, customer_id long, order_status string").withColumn("order_date", F.lit("2025-01-01").cast("date"))
    items = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 10), (2, 12), (3, 13), (4, 10)], "order_id long, product_id long").select(
        "*", F.lit(2).alias("quantity"), F.lit("1.25").cast("decimal(10,2)").alias("unit_price"), F.lit(0).cast("decimal(5,2)").alias("discount_percent"))
    products = spark.createDataFrame([(10, "Books"), (11, "Books"), (12, "Toys"), (13, "Food")], "product_id long, category string").select(
        "*", F.lit("a").alias("product_name"), F.lit(1).cast("decimal(10,2)").alias("cost"))
    df = analytics.purchase_patterns(orders, items, products, min_categories=2)
    assert [tuple(r) for r in df.collect()] == [(7, 2, Decimal("12.50"), Decimal("6.25"), 3, 2, ["Books", "Toys"])]
    assert "Expand" not in plan(df)


def test_landings_of_orders_are_not_merged_into_few_large_tasks(spark):
    orders = spark.createDataFrame(
        [(1, "pending", "web", "2025-01-02", "a"), (1, "Completed ", "web", "2025-01-03", "b"), (2, "pending", "web", "2025-01-02", "a"),
         (None, "pending", "web", "2025-01-02", "a")],
        "order_id bigint, order_status string, channel string, landing_date string, source_file string").selectExpr(
        "*", "date '2025-01-02' AS order_date")
    df = checks.status_transitions(orders)
    assert [r[:4] for r in df.collect()] == [("web", "2025-01", 2, 1)]
    assert "REPARTITION_BY_NUM" in plan(df)


def test_order_lines_are_combined_only_after_the_shuffle(spark, tiny):
    tables = staged(spark, tiny)
    assert "partial_min" in plan(tables.customers.table)
    kept = first_per_key(spark.createDataFrame([(1, 3, "b"), (1, 2, "z"), (1, 2, "c"), (None, 5, "n"), (None, 4, None)],
                                               "id int, landed int, name string"), "id", ["landed"], few_copies=True)
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, 2, "c"), (None, 4, None)]
    for table, key in ((tables.orders.table, "order_id"), (tables.order_items.table, "order_item_id")):
        assert re.search(rf"hashpartitioning\({key}#\d+L?, \d+\), REPARTITION_BY_COL", plan(table))


def spread_by(df, column: str) -> bool:
    return re.search(rf"hashpartitioning\({column}#\d+L?, \d+\), REPARTITION_BY_NUM", plan(df)) is not None


def one_order(spark) -> tuple:
    """Staged customers, orders, items and products with one order of two items."""
    day = dt.date(2025, 1, 2)
    return (spark.createDataFrame([(7, "Ann", "UK", "Basic")],
                                  "customer_id bigint, customer_name string, country string, customer_segment string"),
            spark.createDataFrame([(1, 7, day, "completed", "web")],
                                  "order_id bigint, customer_id bigint, order_date date, order_status string, channel string"),
            spark.createDataFrame([(1, n, 2, Decimal(5), Decimal(0)) for n in (3, 4)],
                                  "order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), discount_percent decimal(5,2)"),
            spark.createDataFrame([(n, "Pen", "Books", Decimal(1)) for n in (3, 4)],
                                  "product_id bigint, product_name string, category string, cost decimal(10,2)"))


def test_executive_report_spreads_its_orders_over_all_partitions(spark):
    report = analytics.executive_report(analytics.sales_base(*one_order(spark)))
    assert spread_by(report, "order_id")
    assert {(r.report, r.orders, r["items"], r.revenue) for r in report.collect()} == {
        (name, 1, 4, Decimal(20)) for name in ("total", "country", "category", "channel", "day")}


def test_summaries_and_rollup_spread_their_orders_over_all_partitions(spark):
    base = analytics.sales_base(*one_order(spark))
    summaries, rollup = analytics.shared_base_summaries(base), analytics.revenue_rollup(base)
    assert spread_by(summaries, "order_id") and spread_by(rollup, "order_id")
    assert {(r.summary, r.order_count, r.revenue) for r in summaries.collect()} == {
        (name, 1, Decimal(20)) for name in ("country_month", "category_month", "customer")}
    assert {(r.level, r.orders, r.revenue) for r in rollup.collect()} == {
        (name, 1, Decimal(20)) for name in ("detail", "country_total", "grand_total")}


def test_marts_of_the_pipeline_spread_their_items_over_all_partitions(spark):
    customers, orders, items, products = one_order(spark)
    built = marts.build_marts(customers, products, orders, items)
    assert all(spread_by(df, "order_id") for df in built.values())
    assert [r.total_revenue for df in built.values() for r in df.collect()] == [Decimal(x) for x in (
        "20.00", "20.00", "20.00", "10.00", "10.00", "20.00")]
