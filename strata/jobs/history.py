"""Jobs that look back: what was valid on the day of an order, and what was known when a month closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import feeds, staged
from strata.operators.asof import join_latest, join_valid
from strata.plans.history import HistoryTable, close_months
from strata.session import new_run_folder


def customer_scd2_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Each customer's country and segment with the dates from and until which they held.

    Adds the landed profiles to the history under ``target``; without one, a new history is started.
    """
    table = HistoryTable(spark, target or new_run_folder(spark, "customer_history"), "customer_id", ["country", "customer_segment"])
    history = table.load(feeds(spark, folder).customer_profile_feed)
    return history.select("customer_id", "country", "customer_segment", "valid_from", "valid_to", "is_current")


def segment_revenue_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue a month by the segment that each customer was in on the day of the order."""
    orders = staged(spark, folder).orders.table.where("order_status = 'completed'").select("customer_id", "order_date", "total_amount")
    history = customer_scd2_history(spark, folder)
    placed = join_valid(orders, history, "customer_id", "order_date", "valid_from", "valid_to", ["customer_segment"])
    per_customer = placed.groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"), "customer_segment", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    return per_customer.groupBy("order_month", "customer_segment").agg(
        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def list_price_variance(spark: SparkSession, folder: str) -> DataFrame:
    """What completed items were charged against the list price of their day, for each month and product."""
    s = staged(spark, folder)
    completed = s.orders.table.where("order_status = 'completed'").select("order_id", "order_date")
    sold = s.order_items.table.join(completed, "order_id").groupBy("product_id", "order_date", "unit_price").agg(F.sum("quantity").alias("units"))
    prices = feeds(spark, folder).product_feed.where("price >= 0").select("product_id", "landing_date", F.col("price").alias("list_price")).distinct()
    priced = join_latest(sold, prices, "product_id", "order_date", "landing_date", ["list_price"])
    listed = F.col("list_price").isNotNull()
    total = lambda of, kind: F.coalesce(F.sum(F.when(listed, of)), F.lit(0)).cast(kind)
    units = F.col("units")
    out = priced.groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"), "product_id").agg(
        total(units, "bigint").alias("quantity"), total(units * F.col("list_price"), "decimal(20,2)").alias("list_value"),
        total(units * F.col("unit_price"), "decimal(20,2)").alias("charged_value"),
        total(F.when(F.col("unit_price") < F.col("list_price"), units), "bigint").alias("below_list_quantity"),
        F.coalesce(F.sum(F.when(~listed, units)), F.lit(0)).alias("unpriced_quantity"))
    return out.select("order_month", "product_id", "quantity", "list_value", "charged_value",
                      (F.col("charged_value") - F.col("list_value")).cast("decimal(20,2)").alias("variance"), "below_list_quantity", "unpriced_quantity")


def monthly_close_restatement(spark: SparkSession, folder: str, ledger: str | None = None, strict: bool = False) -> DataFrame:
    """Each month's completed revenue as it was closed, and how later landings have restated it.

    Closed months are kept in the table ``ledger``; without one, a new table is started.
    """
    return close_months(feeds(spark, folder).order_feed, ledger or f"{new_run_folder(spark, 'close')}/closed_months", strict)
