"""Nested web baskets: parallel arrays, nested structs and free-text timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import calendar_parts, parse_timestamp, parse_with, TIMESTAMP_FORMATS
from strata.operators.windows import group_row_number, previous_value


def explode_lines(baskets: DataFrame) -> DataFrame:
    """One row per product position; price and quantity from the same position or NULL."""
    exploded = baskets.select("basket_id", "prices", "quantities",
                              F.posexplode("products").alias("position", "product"))
    return exploded.select("basket_id", F.col("position").cast("int"), "product",
                           F.get("prices", F.col("position")).alias("price"),
                           F.get("quantities", F.col("position")).alias("quantity"))


def flatten_shipping(baskets: DataFrame) -> DataFrame:
    return baskets.select("basket_id", F.col("shipping.city").alias("ship_city"),
                          F.col("shipping.postcode").alias("ship_postcode"),
                          F.col("shipping.express").alias("ship_express"))


def parse_timestamps(baskets: DataFrame) -> DataFrame:
    parsed = baskets.select("basket_id", parse_timestamp("order_timestamp").alias("order_ts"))
    parts = calendar_parts("order_ts")
    return parsed.select("basket_id", "order_ts", *[c.alias(n) for n, c in parts.items()])


def flat_orders(baskets: DataFrame) -> DataFrame:
    """Basket totals, counts, mean price, order date parts and amount band."""
    present = F.filter("prices", lambda x: x.isNotNull())
    total = F.when(F.col("prices").isNotNull(),
                   F.aggregate(present, F.lit(0.0).cast("double"), lambda acc, x: acc + x))
    mean = F.when(F.size(present) > 0, total / F.size(present))
    shape, pattern = TIMESTAMP_FORMATS[0]
    order_date = F.to_date(parse_with("order_timestamp", shape, pattern))
    out = baskets.select(
        "basket_id", "customer_id", "country", "status",
        F.when(F.col("products").isNotNull(), F.size("products")).cast("int").alias("item_count"),
        total.alias("total_amount"), mean.alias("avg_price"), order_date.alias("order_date"))
    band = (F.when(F.col("total_amount") < 200, "Low").when(F.col("total_amount") < 400, "Medium")
            .when(F.col("total_amount").isNotNull(), "High"))
    return out.select("*", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
                      band.alias("amount_band"))


def match_orders(baskets: DataFrame, orders: DataFrame) -> DataFrame:
    """Each basket with the order that a customer placed on its day, none being used twice.

    Within a customer and day, the first basket takes the first order, the second the second, and so on.
    """
    dated = baskets.select("basket_id", "customer_id", parse_timestamp("order_timestamp").alias("_ts"))
    dated = dated.withColumn("basket_date", F.to_date("_ts"))
    day = ["customer_id", "basket_date"]
    wanted = group_row_number(dated.where("_ts IS NOT NULL"), day, ["_ts", "basket_id"], "_turn")
    placed = orders.select("customer_id", F.col("order_date").alias("basket_date"), "order_id", "order_status", "total_amount")
    matched = wanted.join(group_row_number(placed, day, ["order_id"], "_turn"), [*day, "_turn"], "left").drop("_turn")
    return matched.unionByName(dated.where("_ts IS NULL"), allowMissingColumns=True).select(
        "basket_id", "customer_id", "basket_date", "order_id", "order_status", "total_amount")


def changes(baskets: DataFrame) -> DataFrame:
    """What each dated basket keeps, adds and drops against the same customer's basket before it."""
    nothing = F.array().cast("array<string>")
    products = F.array_distinct(F.filter(F.coalesce("products", nothing), lambda p: p.isNotNull()))
    dated = baskets.select("basket_id", "customer_id", parse_timestamp("order_timestamp").alias("_ts"), products.alias("_products")).where("_ts IS NOT NULL")
    dated = dated.withColumn("_own", F.struct("basket_id", "_products"))
    paired = previous_value(dated, "customer_id", ["_ts", "basket_id"], "_own", "_previous")
    before = F.coalesce(F.col("_previous._products"), nothing)
    return paired.select(
        "basket_id", "customer_id", F.col("_previous.basket_id").alias("previous_basket_id"),
        F.sort_array(F.array_intersect("_products", before)).alias("kept"),
        F.sort_array(F.array_except("_products", before)).alias("added"),
        F.sort_array(F.array_except(before, "_products")).alias("dropped"))
