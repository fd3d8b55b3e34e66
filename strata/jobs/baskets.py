"""Jobs over the nested web basket feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import feeds, staged
from strata.plans import baskets as B
from strata.session import new_run_folder

FLAT_ORDER_COLUMNS = ["basket_id", "customer_id", "country", "status", "item_count", "total_amount", "avg_price",
                      "order_date", "order_year", "order_month", "amount_band"]


def basket_explode_lines(spark: SparkSession, folder: str) -> DataFrame:
    return B.explode_lines(feeds(spark, folder).basket_feed)


def basket_shipping_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return B.flatten_shipping(feeds(spark, folder).basket_feed)


def basket_timestamp_parsing(spark: SparkSession, folder: str) -> DataFrame:
    return B.parse_timestamps(feeds(spark, folder).basket_feed)


def nested_orders_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Flat basket orders written partitioned by order year and month, returned as read back."""
    flat = B.flat_orders(feeds(spark, folder).basket_feed)
    path = f"{new_run_folder(spark, 'baskets')}/flat_orders"
    flat.write.mode("overwrite").partitionBy("order_year", "order_month").parquet(path)
    return spark.read.schema(flat.schema).parquet(path).select(*FLAT_ORDER_COLUMNS)


def basket_to_order_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each basket with the staged order of the same customer and day that it most likely became, if any."""
    return B.match_orders(feeds(spark, folder).basket_feed, staged(spark, folder).orders.table)


def basket_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought again, added and dropped from one basket of a customer to the next."""
    return B.changes(feeds(spark, folder).basket_feed)
