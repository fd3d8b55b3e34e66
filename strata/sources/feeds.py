"""Landed retail feeds and their schemas.

A feed folder holds one Parquet dataset per feed (``<folder>/<feed>.parquet``),
each row carrying the ``landing_date`` and ``source_file`` of the landing
file it came from. Readers always pass the declared schema so a scan never
infers types and every column keeps the type the staging rules expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCT_FEED = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("cost", T.DecimalType(10, 2)),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("landing_date", T.DateType()),
    T.StructField("source_file", T.StringType()),
])

CATEGORY_TREE = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("parent_category_id", T.LongType()),
    T.StructField("level", T.IntegerType()),
])

CUSTOMER_FEED = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("landing_date", T.DateType()),
    T.StructField("source_file", T.StringType()),
])

ORDER_FEED = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("total_amount", T.DecimalType(10, 2)),
    T.StructField("landing_date", T.DateType()),
    T.StructField("source_file", T.StringType()),
])

ORDER_LINE_FEED = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("discount_percent", T.DecimalType(5, 2)),
    T.StructField("landing_date", T.DateType()),
    T.StructField("source_file", T.StringType()),
])

SHIPPING = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("express", T.BooleanType()),
])

BASKET_FEED = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("products", T.ArrayType(T.StringType())),
    T.StructField("prices", T.ArrayType(T.DoubleType())),
    T.StructField("quantities", T.ArrayType(T.IntegerType())),
    T.StructField("order_timestamp", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("shipping", SHIPPING),
])

EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("department", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("salary", T.LongType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("hire_date", T.DateType()),
])

EMPLOYEE_SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("product", T.StringType()),
])

EMPLOYEE_CSV_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

CUSTOMER_PROFILE_FEED = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("loyalty_points", T.IntegerType()),
    T.StructField("landing_date", T.DateType()),
    T.StructField("source_file", T.StringType()),
])

SCHEMAS = {
    "product_feed": PRODUCT_FEED,
    "category_tree": CATEGORY_TREE,
    "customer_feed": CUSTOMER_FEED,
    "order_feed": ORDER_FEED,
    "order_line_feed": ORDER_LINE_FEED,
    "basket_feed": BASKET_FEED,
    "employees": EMPLOYEES,
    "employee_sales": EMPLOYEE_SALES,
    "employee_csv_lines": EMPLOYEE_CSV_LINES,
    "customer_profile_feed": CUSTOMER_PROFILE_FEED,
}

# The four feeds the raw layer ingests, keyed by raw table name.
RAW_FEEDS = {
    "customers": "customer_feed",
    "products": "product_feed",
    "orders": "order_feed",
    "order_items": "order_line_feed",
}


def feed_path(folder: str, feed: str) -> str:
    return f"{folder.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Scan one feed with its declared schema."""
    return spark.read.schema(SCHEMAS[feed]).parquet(feed_path(folder, feed))


class Feeds:
    """Lazy access to every feed of one landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, feed: str) -> DataFrame:
        if feed in SCHEMAS:
            return read_feed(self.spark, self.folder, feed)
        raise AttributeError(feed)

    def path(self, feed: str) -> str:
        return feed_path(self.folder, feed)
