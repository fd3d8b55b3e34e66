"""Staging layer: raw landed rows to keyed, validated tables.

Each builder follows the same order: keep one row per business key (its
earliest landing), tidy text, then drop rows that break a rule. Because the
key is chosen before validation, a key whose earliest row is bad is lost even
when a later landing would have passed; that is the documented behaviour of
the layer, not an accident.

Each feed is cut to the columns its table keeps before the key dedupe, so
lineage and unused columns are never shuffled; rows equal in key and
landing date are identical, so the choice of survivor does not change.

Every step is lazy. Row counts per step are gathered with
``DataFrame.observe`` and become available after the one action that writes
the table, so reporting costs no extra pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions.money import line_revenue, money
from strata.functions.text import capitalize_words, is_valid_email
from strata.operators.dedupe import first_per_key

# Domains shared by staging and validation.
ORDER_STATUSES = ("completed", "pending", "cancelled", "returned")
CATEGORIES = ("Electronics", "Clothing", "Food", "Books", "Home", "Sports", "Toys")
SEGMENTS = ("Premium", "Standard", "Basic")

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "country", "signup_date", "customer_segment"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price", "cost"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "order_status", "channel", "total_amount"]
ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price",
                "discount_percent", "line_total"]




@dataclass
class StageResult:
    """A staged table plus the observations that describe how it was built."""

    table: DataFrame
    observations: dict[str, Observation] = field(default_factory=dict)

    def metrics(self) -> dict[str, dict]:
        """Observed values; call only after an action on ``table``."""
        return {name: obs.get for name, obs in self.observations.items()}


def _observed(df: DataFrame, name: str, obs: dict | None, *exprs) -> DataFrame:
    """Attach row counts (and ``exprs``) to ``df`` when observing; a no-op otherwise.

    Observation nodes stop column pruning and filter push-down below them,
    so analytical reads of a staged table build it without them.
    """
    if obs is None:
        return df
    ob = Observation()
    obs[name] = ob
    return df.observe(ob, F.count(F.lit(1)).alias("rows"), *exprs)


CUSTOMER_STEPS = ["dedupe_id", "normalize_name", "drop_bad_email", "drop_missing", "fill_defaults", "dedupe_email"]


def stage_customers(raw: DataFrame, observe: bool = False) -> StageResult:
    """One row per customer id with tidy names, valid and unique emails, defaults filled."""
    obs: dict[str, Observation] | None = {} if observe else None
    start = _observed(raw, "input", obs).select(*CUSTOMER_COLUMNS, "landing_date")
    by_id = first_per_key(start, "customer_id", ["landing_date"])
    by_id = _observed(by_id, "dedupe_id", obs)
    named = by_id.withColumn("customer_name", capitalize_words("customer_name"))
    good_email = named.where(is_valid_email("email"))
    good_email = _observed(good_email, "drop_bad_email", obs)
    complete = good_email.where(F.col("customer_name").isNotNull() & F.col("signup_date").isNotNull())
    complete = _observed(
        complete, "drop_missing", obs,
        F.count_if(F.col("country").isNull()).alias("null_country"),
        F.count_if(F.col("customer_segment").isNull()).alias("null_segment"))
    filled = complete.fillna({"country": "Unknown", "customer_segment": "Standard"})
    unique_email = first_per_key(filled.select(*CUSTOMER_COLUMNS), "email", ["signup_date", "customer_id"])
    unique_email = _observed(unique_email, "dedupe_email", obs)
    return StageResult(unique_email.select(*CUSTOMER_COLUMNS), obs or {})


def customer_step_report(result: StageResult) -> list[tuple]:
    """Rows in, rows out, removed and filled per customer staging step.

    Reads the observations, so it must follow an action on ``result.table``.
    """
    m = result.metrics()
    counts = {
        "input": m["input"]["rows"],
        "dedupe_id": m["dedupe_id"]["rows"],
        "normalize_name": m["dedupe_id"]["rows"],
        "drop_bad_email": m["drop_bad_email"]["rows"],
        "drop_missing": m["drop_missing"]["rows"],
        "fill_defaults": m["drop_missing"]["rows"],
        "dedupe_email": m["dedupe_email"]["rows"],
    }
    filled = m["drop_missing"]["null_country"] + m["drop_missing"]["null_segment"]
    rows, previous = [], counts["input"]
    for number, step in enumerate(CUSTOMER_STEPS, start=1):
        out = counts[step]
        rows.append((number, step, previous, out, previous - out, filled if step == "fill_defaults" else 0))
        previous = out
    return rows


def stage_products(raw: DataFrame, observe: bool = False) -> StageResult:
    """One row per product id from its earliest snapshot, tidy name, non-negative money."""
    obs: dict[str, Observation] | None = {} if observe else None
    start = _observed(raw, "input", obs).select(*PRODUCT_COLUMNS, "landing_date")
    first = first_per_key(start, "product_id", ["landing_date"])
    first = _observed(first, "dedupe_id", obs)
    named = first.withColumn("product_name", capitalize_words("product_name"))
    valid = named.where(
        F.col("product_name").isNotNull() & F.col("category").isNotNull()
        & F.col("price").isNotNull() & F.col("cost").isNotNull()
        & (F.col("price") >= 0) & (F.col("cost") >= 0))
    valid = _observed(valid.select(*PRODUCT_COLUMNS), "valid", obs)
    return StageResult(valid, obs or {})


def stage_orders(raw: DataFrame, customers: DataFrame, observe: bool = False) -> StageResult:
    """One row per order id from its earliest landing, known customer, valid status and amount."""
    obs: dict[str, Observation] | None = {} if observe else None
    start = _observed(raw, "input", obs).select(*ORDER_COLUMNS, "landing_date")
    first = first_per_key(start, "order_id", ["landing_date"], few_copies=True).select(*ORDER_COLUMNS)
    known = customers.select("customer_id").withColumn("_known", F.lit(True))
    flagged = first.join(known, "customer_id", "left")
    missing = (F.col("customer_id").isNull() | F.col("order_date").isNull()
               | F.col("order_status").isNull() | F.col("total_amount").isNull())
    bad_status = F.col("order_status").isNotNull() & ~F.col("order_status").isin(*ORDER_STATUSES)
    negative = F.col("total_amount") < 0
    unknown = F.col("customer_id").isNotNull() & F.col("_known").isNull()
    flagged = _observed(
        flagged, "dedupe_id", obs,
        F.count_if(missing).alias("missing_fields"),
        F.count_if(bad_status).alias("invalid_status"),
        F.count_if(F.coalesce(negative, F.lit(False))).alias("negative_amount"),
        F.count_if(unknown).alias("unknown_customer"))
    kept = flagged.where(~missing & ~bad_status & ~negative & ~unknown)
    kept = _observed(kept.select(*ORDER_COLUMNS), "valid", obs)
    return StageResult(kept, obs or {})


def stage_order_items(raw: DataFrame, orders: DataFrame, products: DataFrame,
                      observe: bool = False) -> StageResult:
    """One row per item id from its earliest landing, known order and product, valid values, line total."""
    obs: dict[str, Observation] | None = {} if observe else None
    start = _observed(raw, "input", obs).select(*ITEM_COLUMNS[:-1], "landing_date")
    first = first_per_key(start, "order_item_id", ["landing_date"], few_copies=True)
    first = _observed(first, "dedupe_id", obs)
    valid = first.where(
        (F.col("quantity") > 0) & (F.col("unit_price") >= 0)
        & (F.col("discount_percent") >= 0) & (F.col("discount_percent") <= 100))
    valid = (valid
             .join(orders.select("order_id"), "order_id", "left_semi")
             .join(products.select("product_id"), "product_id", "left_semi"))
    staged = valid.withColumn("line_total", money(line_revenue(), 10, 2)).select(*ITEM_COLUMNS)
    staged = _observed(staged, "valid", obs)
    return StageResult(staged, obs or {})


@dataclass
class StagedTables:
    """The four staged tables built from one set of raw rows."""

    customers: StageResult
    products: StageResult
    orders: StageResult
    order_items: StageResult

    def tables(self) -> dict[str, DataFrame]:
        return {"customers": self.customers.table, "products": self.products.table,
                "orders": self.orders.table, "order_items": self.order_items.table}


def build_staging(customer_rows: DataFrame, product_rows: DataFrame, order_rows: DataFrame,
                  item_rows: DataFrame, observe: bool = False) -> StagedTables:
    """Build all staged tables lazily, each from the layer below and its parents."""
    customers = stage_customers(customer_rows, observe)
    products = stage_products(product_rows, observe)
    orders = stage_orders(order_rows, customers.table, observe)
    items = stage_order_items(item_rows, orders.table, products.table, observe)
    return StagedTables(customers, products, orders, items)
