"""Jobs that build and replace the staging tables and the five marts.

Each job builds its table from the feeds, replaces the table in a fresh run
folder and returns the table as read back, so the returned rows are exactly
the published ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import publish, staged
from strata.plans import marts
from strata.plans.staging import customer_step_report
from strata.session import new_run_folder


STEP_SCHEMA = "step_no int, step string, rows_in bigint, rows_out bigint, removed bigint, nulls_filled bigint"


def _replace(spark: SparkSession, df: DataFrame, layer: str, table: str) -> DataFrame:
    return publish(df, f"{new_run_folder(spark, layer)}/{table}")


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers: one row per id, tidy name, valid unique email, defaults.

    The rows removed by each step (duplicates, invalid emails, missing fields,
    repeated emails) are observed during the write and saved beside the table
    as ``customers_steps``.
    """
    root = new_run_folder(spark, "staging")
    result = staged(spark, folder, observe=True).customers
    table = publish(result.table, f"{root}/customers")
    steps = spark.createDataFrame(customer_step_report(result), STEP_SCHEMA)
    steps.write.mode("overwrite").parquet(f"{root}/customers_steps")
    return table


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Staged products: earliest snapshot per id, tidy name, non-negative price and cost."""
    return _replace(spark, staged(spark, folder).products.table, "staging", "products")


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders: earliest landing per id, known customer, valid status and amount.

    Rejections per reason are observed during the write and saved beside the
    table as ``orders_rejections``.
    """
    root = new_run_folder(spark, "staging")
    result = staged(spark, folder, observe=True).orders
    table = publish(result.table, f"{root}/orders")
    m = result.metrics()["dedupe_id"]
    reasons = [(k, int(m[k])) for k in ("missing_fields", "invalid_status", "negative_amount", "unknown_customer")]
    spark.createDataFrame(reasons, "reason string, rows bigint").write.mode("overwrite") \
        .parquet(f"{root}/orders_rejections")
    return table


def stage_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order items with exact line totals."""
    return _replace(spark, staged(spark, folder).order_items.table, "staging", "order_items")


def daily_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    s = staged(spark, folder)
    return _replace(spark, marts.daily_sales(s.orders.table, s.order_items.table), "prod", "daily_sales")


def monthly_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    s = staged(spark, folder)
    return _replace(spark, marts.monthly_sales(s.orders.table, s.order_items.table), "prod", "monthly_sales")


def daily_category_metrics(spark: SparkSession, folder: str) -> DataFrame:
    s = staged(spark, folder)
    df = marts.daily_category_metrics(s.orders.table, s.order_items.table, s.products.table)
    return _replace(spark, df, "prod", "daily_category_metrics")


def daily_product_metrics(spark: SparkSession, folder: str) -> DataFrame:
    s = staged(spark, folder)
    df = marts.daily_product_metrics(s.orders.table, s.order_items.table, s.products.table)
    return _replace(spark, df, "prod", "daily_product_metrics")


def customer_metrics_mart(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    s = staged(spark, folder)
    df = marts.customer_metrics(s.customers.table, s.orders.table, s.order_items.table, as_of)
    return _replace(spark, df, "prod", "customer_metrics")
