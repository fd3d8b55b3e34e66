"""Reporting marts over the staged tables.

All marts count completed orders only. Items are first reduced to one row
per order (quantity and exact revenue per order) right after the join on
``order_id``; the join already leaves the data partitioned by ``order_id``,
so that reduction needs no extra shuffle, and every later grouping works on
order grain instead of item grain. Distinct-order counts then become plain
counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import line_revenue, money, ratio_money
from strata.operators.joins import spread

MART_NAMES = ("daily_sales_mart", "monthly_sales_mart", "daily_category_metrics", "daily_product_metrics",
              "customer_metrics_mart")


def completed_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status") == "completed")


def completed_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Staged items of completed orders with order date, customer and exact line revenue."""
    done = completed_orders(orders).select("order_id", "customer_id", "order_date")
    return (items.join(done, "order_id")
            .select("order_id", "customer_id", "order_date", "product_id", "quantity", "unit_price",
                    "discount_percent", line_revenue().alias("revenue")))


def completed_lines_with_products(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Completed lines joined to the staged product catalogue (name, category, cost)."""
    return completed_lines(orders, items).join(
        products.select("product_id", "product_name", "category", "cost"), "product_id")


def order_totals(lines: DataFrame, *extra) -> DataFrame:
    """One row per order: its date, customer, quantity and exact revenue."""
    return (lines.groupBy("order_id", "customer_id", "order_date", *extra)
            .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")))


def _sales_measures() -> list:
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").alias("total_items"),
        F.sum("revenue").alias("_revenue"),
        F.count_distinct("customer_id").alias("total_customers"),
    ]


def _finish_sales(df: DataFrame, keys: list) -> DataFrame:
    return df.select(
        *keys,
        F.col("total_orders"),
        F.col("total_items").cast("bigint").alias("total_items"),
        money("_revenue").alias("total_revenue"),
        F.col("total_customers"),
        ratio_money("_revenue", "total_orders").alias("avg_order_value"),
    )


def daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order date: orders, items, revenue, customers and mean order value."""
    per_order = order_totals(completed_lines(orders, items))
    daily = per_order.groupBy("order_date").agg(*_sales_measures())
    return _finish_sales(daily, ["order_date"])


def monthly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per calendar month; customers are distinct over the month, not summed over days."""
    per_order = order_totals(completed_lines(orders, items))
    monthly = (per_order
               .withColumn("year_month", F.date_format("order_date", "yyyy-MM"))
               .groupBy("year_month").agg(*_sales_measures()))
    return _finish_sales(monthly.select(
        "*",
        F.substring("year_month", 1, 4).cast("int").alias("year"),
        F.substring("year_month", 6, 2).cast("int").alias("month"),
    ), ["year_month", "year", "month"])


def daily_category_metrics(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order date and staged category: orders, items, revenue, customers, products."""
    lines = completed_lines_with_products(orders, items, products)
    # One row per order, category and product first: the three distinct counts
    # then expand a reduced set instead of every item row.
    grain = (lines.groupBy("order_date", "category", "order_id", "customer_id", "product_id")
             .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")))
    out = grain.groupBy("order_date", "category").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_items"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    return out.select("order_date", "category", "total_orders",
                      F.col("total_items").cast("bigint").alias("total_items"),
                      money("revenue").alias("total_revenue"), "unique_customers", "unique_products")


def daily_product_metrics(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order date and product: orders, quantity, revenue and customers, with name and category."""
    lines = completed_lines(orders, items)
    grain = (lines.groupBy("order_date", "product_id", "order_id", "customer_id")
             .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")))
    out = grain.groupBy("order_date", "product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    named = out.join(products.select("product_id", "product_name", "category"), "product_id")
    return named.select("order_date", "product_id", "product_name", "category", "total_orders",
                        F.col("total_quantity").cast("bigint").alias("total_quantity"),
                        money("revenue").alias("total_revenue"), "unique_customers")


def customer_metrics(customers: DataFrame, orders: DataFrame, items: DataFrame,
                     as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Lifetime metrics for every staged customer; non-buyers get zeros and NULL dates.

    Orders without items still count as orders; their revenue is zero.
    """
    done = completed_orders(orders)
    order_stats = done.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("total_orders"))
    item_stats = (items.join(done.select("order_id", "customer_id"), "order_id")
                  .groupBy("customer_id")
                  .agg(F.sum("quantity").alias("total_items"), F.sum(line_revenue()).alias("revenue")))
    as_of_col = F.lit(as_of)
    joined = (customers.select("customer_id", "customer_name", "customer_segment")
              .join(order_stats, "customer_id", "left")
              .join(item_stats, "customer_id", "left"))
    revenue = money(F.coalesce(F.col("revenue"), F.lit(0)))
    orders_n = F.coalesce(F.col("total_orders"), F.lit(0))
    return joined.select(
        "customer_id", "customer_name", "customer_segment", "first_order_date", "last_order_date",
        orders_n.alias("total_orders"),
        F.coalesce(F.col("total_items"), F.lit(0)).cast("bigint").alias("total_items"),
        revenue.alias("total_revenue"),
        ratio_money(revenue, F.greatest(orders_n, F.lit(1))).alias("avg_order_value"),
        F.datediff(as_of_col, F.col("first_order_date")).alias("days_since_first_order"),
        F.datediff(as_of_col, F.col("last_order_date")).alias("days_since_last_order"),
    )


def build_marts(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame,
                as_of: dt.date = dt.date(2026, 1, 1)) -> dict[str, DataFrame]:
    """All five marts, lazily, in publishing order.

    Each joins the items to their orders and sums them in the same tasks, so the items are spread over many.
    """
    items = spread(items, "order_id")
    return {
        "daily_sales_mart": daily_sales(orders, items),
        "monthly_sales_mart": monthly_sales(orders, items),
        "daily_category_metrics": daily_category_metrics(orders, items, products),
        "daily_product_metrics": daily_product_metrics(orders, items, products),
        "customer_metrics_mart": customer_metrics(customers, orders, items, as_of),
    }
