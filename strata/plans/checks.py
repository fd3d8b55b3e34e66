"""Profiling, validation and reconciliation of raw and staged tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import parse_date, parse_timestamp
from strata.functions.money import money, pct
from strata.functions.text import EMAIL_PATTERN, PHONE_PATTERN, full_match, is_valid_email
from strata.operators import quality as Q
from strata.operators.joins import spread
from strata.plans.marts import completed_lines
from strata.plans.staging import CATEGORIES, ORDER_STATUSES, SEGMENTS


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls, null share, completeness, distinct values, min and max as text, duplicate rows.

    All statistics of all columns come from one aggregation.
    """
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("_distinct_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs += [F.count_if(col.isNull()).alias(f"n{i}"), F.count_distinct(col).alias(f"d{i}"),
                 F.min(col).cast("string").alias(f"lo{i}"), F.max(col).cast("string").alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = F.col("_rows")
    stats = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                 F.col(f"d{i}").alias("distinct_count"), F.col(f"lo{i}").alias("min_value"),
                 F.col(f"hi{i}").alias("max_value"))
        for i, c in enumerate(df.columns)]))
    exploded = one.select("_rows", "_distinct_rows", stats.alias("s")).select("_rows", "_distinct_rows", "s.*")
    return exploded.select(
        "column_name", "null_count",
        pct("null_count", rows).alias("null_pct"),
        (F.lit(1.0) - F.try_divide(F.col("null_count").cast("double"), rows)).alias("completeness"),
        "distinct_count", "min_value", "max_value",
        (rows - F.col("_distinct_rows")).alias("duplicate_rows"))


def completeness(df: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per column: non-NULL share of all rows and whether it reaches ``threshold``."""
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("filled"))
                               for i, c in enumerate(df.columns)]))
    out = one.select("_rows", rows.alias("r")).select("_rows", "r.*")
    share = F.when(F.col("_rows") > 0, F.col("filled") / F.col("_rows"))
    return out.select("column_name", share.alias("completeness"),
                      F.coalesce(share >= threshold, F.lit(False)).alias("passed"))


def key_skew_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows and share per key value, hottest first (dense rank over the distinct keys)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.select(key, "row_count", (F.col("row_count") / total).alias("share"),
                         F.dense_rank().over(Window.orderBy(F.col("row_count").desc())).cast("int").alias("rank"))


def table_audit(spark: SparkSession, tables: dict[str, str], reader) -> DataFrame:
    """Rows, columns and ok / empty / missing status for each named table.

    ``reader(name)`` returns the table's DataFrame or raises when it cannot be read.
    """
    parts = []
    schema = "table_name string, row_count bigint, column_count int, status string"
    for name in tables:
        try:
            df = reader(name)
            ncols = len(df.columns)
        except Exception:
            parts.append(spark.createDataFrame([(name, None, None, "missing")], schema))
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(ncols).alias("column_count"),
            F.when(F.col("row_count") > 0, "ok").otherwise("empty").alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_compare(spark: SparkSession, old: T.StructType, new: T.StructType) -> DataFrame:
    """Columns added, removed or retyped between two schemas."""
    old_t = {f.name: f.dataType.simpleString() for f in old.fields}
    new_t = {f.name: f.dataType.simpleString() for f in new.fields}
    rows = []
    for name in sorted(set(old_t) | set(new_t)):
        if name not in old_t:
            rows.append((name, "added", None, new_t[name]))
        elif name not in new_t:
            rows.append((name, "removed", old_t[name], None))
        elif old_t[name] != new_t[name]:
            rows.append((name, "retyped", old_t[name], new_t[name]))
    return spark.createDataFrame(rows, "column_name string, change string, old_type string, new_type string")


def duplicate_flags(orders: DataFrame) -> DataFrame:
    """Order ids landed more than once, with the number of distinct versions and landing dates."""
    payload = F.struct("order_id", "customer_id", "order_date", "order_status", "channel", "total_amount")
    per = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(payload).alias("distinct_versions"),
        F.count_distinct("landing_date").alias("landing_dates"))
    return (per.where(F.col("row_count") > 1)
            .withColumn("conflicting", F.col("distinct_versions") > 1))


def late_arrival_profile(orders: DataFrame) -> DataFrame:
    delay = F.datediff("landing_date", "order_date")
    band = (F.when(F.col("order_date").isNull(), "unknown").when(delay < 0, "negative")
            .when(delay == 0, "same_day").when(delay <= 3, "1_3_days").when(delay <= 7, "4_7_days")
            .when(delay <= 30, "8_30_days").otherwise("over_30_days"))
    return (orders.select(F.date_format("order_date", "yyyy-MM").alias("order_month"), band.alias("band"),
                          delay.alias("delay"))
            .groupBy("order_month", "band").agg(F.count(F.lit(1)).alias("row_count"),
                                                F.max("delay").alias("max_delay")))


def issue_tags(customers: DataFrame) -> DataFrame:
    """Comma-joined issue codes per raw customer row, or VALID."""
    codes = F.concat_ws(",",
                        F.when(F.col("customer_name").isNull(), "NULL_NAME"),
                        F.when(~is_valid_email("email"), "BAD_EMAIL"),
                        F.when(F.col("country").isNull(), "NULL_COUNTRY"),
                        F.when(~F.coalesce(F.col("customer_segment").isin(*SEGMENTS), F.lit(False)), "BAD_SEGMENT"),
                        F.when(F.col("signup_date").isNull(), "NULL_SIGNUP"))
    return customers.select("customer_id", "landing_date",
                            F.when(codes == "", "VALID").otherwise(codes).alias("issues"))


def customer_rules(df: DataFrame) -> list[Q.Rule]:
    return [Q.not_null(df, "customer_id"), Q.not_null(df, "customer_name"), Q.not_null(df, "email"),
            Q.unique(df, "customer_id"), Q.unique(df, "email"),
            Q.matches(df, "email", EMAIL_PATTERN, "email_format"),
            Q.in_range(df, "signup_date", dt.date(2024, 1, 1), dt.date(2025, 12, 31), nulls="pass"),
            Q.allowed(df, "customer_segment", SEGMENTS)]


RULE_REPORT_SCHEMA = ("rule string, column_name string, failed_rows bigint, passed boolean, pass_rate double, "
                      "examples array<string>")


def rule_report(spark: SparkSession, df: DataFrame, rules: list[Q.Rule], assert_all: bool = False) -> DataFrame:
    results = Q.evaluate(df, rules)
    if assert_all:
        Q.assert_valid(results)
    rows = [(r["rule"], r["column_name"], r["failed_rows"], r["passed"], r["pass_rate"], r["examples"])
            for r in results]
    return spark.createDataFrame(rows, RULE_REPORT_SCHEMA)


def order_row_flags(orders: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Raw order rows with one flag per quality rule and ``is_quality_pass``."""
    flags = {
        "has_required": (F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
                         & F.col("order_date").isNotNull() & F.col("order_status").isNotNull()
                         & F.col("total_amount").isNotNull()),
        "amount_ok": F.coalesce((F.col("total_amount") >= 0) & (F.col("total_amount") <= 100000), F.lit(False)),
        "status_ok": F.coalesce(F.col("order_status").isin(*ORDER_STATUSES), F.lit(False)),
        "date_ok": F.coalesce((F.col("order_date") >= F.lit(dt.date(2024, 1, 1)))
                              & (F.col("order_date") <= F.lit(as_of)), F.lit(False)),
    }
    flagged = orders.withColumns(flags)
    return flagged.withColumn("is_quality_pass", F.col("has_required") & F.col("amount_ok") & F.col("status_ok")
                              & F.col("date_ok"))


def quality_grade(flagged: DataFrame) -> DataFrame:
    one = flagged.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if("is_quality_pass").alias("passing_rows"))
    score = F.when(F.col("total_rows") > 0, pct("passing_rows", "total_rows"))
    return one.select("total_rows", "passing_rows", score.alias("score")).withColumn("grade", Q.grade(F.col("score")))


def timeliness(baskets: DataFrame, as_of: dt.datetime = dt.datetime(2026, 1, 1), max_age_days: int = 730) -> DataFrame:
    ts = parse_timestamp("order_timestamp")
    oldest = as_of - dt.timedelta(days=max_age_days)
    cls = (F.when(F.col("order_timestamp").isNull(), "missing").when(ts.isNull(), "unparseable")
           .when(ts > F.lit(as_of), "future").when(ts < F.lit(oldest), "too_old").otherwise("valid"))
    total = baskets.agg(F.count(F.lit(1))).scalar()
    return (baskets.groupBy(cls.alias("class")).agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("share", F.col("row_count") / total))


CSV_HEADER = ["id", "name", "email", "department", "salary", "age", "hire_date"]
CSV_TEXT_SCHEMA = ", ".join(f"{c} string" for c in CSV_HEADER)
_INT = r"^[+-]?\d+$"


def csv_fields(lines: DataFrame) -> DataFrame:
    """Data lines (not the header, not empty) with their comma-separated fields.

    ``fields`` splits on every comma; ``parsed`` honours double quotes, as a
    CSV reader does, and ``field_count`` counts fields outside quotes.
    """
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    outside_quotes = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
    return data.select("line_id", "source_file", "line_no", "line",
                       F.split("line", ",").alias("fields"),
                       F.size(F.split("line", outside_quotes)).alias("field_count"),
                       F.from_csv("line", CSV_TEXT_SCHEMA, {"mode": "PERMISSIVE"}).alias("parsed"))


def typed_csv(lines: DataFrame) -> DataFrame:
    """Parse staff CSV lines with the fixed schema and mark each data line good or bad."""
    f = csv_fields(lines)

    def p(c):
        return F.col(f"parsed.{c}")

    salary_ok = p("salary").isNull() | p("salary").rlike(_INT) & p("salary").try_cast("int").isNotNull()
    age_ok = p("age").isNull() | p("age").rlike(_INT) & p("age").try_cast("int").isNotNull()
    date_ok = p("hire_date").isNull() | parse_date(p("hire_date")).isNotNull()
    id_ok = p("id").rlike(_INT) & p("id").try_cast("bigint").isNotNull()
    good = (F.col("field_count") == len(CSV_HEADER)) & F.coalesce(id_ok, F.lit(False)) & salary_ok & age_ok & date_ok
    return f.select("source_file", "line_no", "line", F.coalesce(good, F.lit(False)).alias("is_good"),
                    p("id").try_cast("bigint").alias("id"), p("name").alias("name"), p("email").alias("email"),
                    p("department").alias("department"), p("salary").try_cast("int").alias("salary"),
                    p("age").try_cast("int").alias("age"), parse_date(p("hire_date")).alias("hire_date"))


def conversion_report(lines: DataFrame) -> DataFrame:
    """Converted, empty and failed field counts for salary, age and hire_date (split on every comma)."""
    f = csv_fields(lines)
    targets = {"salary": (4, "int"), "age": (5, "int"), "hire_date": (6, "date")}
    aggs = []
    for name, (idx, kind) in targets.items():
        v = F.get(F.col("fields"), idx)
        if kind == "int":
            ok = v.rlike(_INT) & v.try_cast("int").isNotNull()
        else:
            ok = parse_date(v).isNotNull()
        empty = v.isNull() | (v == "")
        aggs += [F.count_if(~empty & F.coalesce(ok, F.lit(False))).alias(f"{name}_converted"),
                 F.count_if(empty).alias(f"{name}_empty"),
                 F.count_if(~empty & ~F.coalesce(ok, F.lit(False))).alias(f"{name}_failed")]
    one = f.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"{n}_converted").alias("converted"),
                                        F.col(f"{n}_empty").alias("empty"), F.col(f"{n}_failed").alias("failed"))
                               for n in targets]))
    return one.select(rows.alias("r")).select("r.*")


def _rows_less_distinct(column: str) -> Column:
    return F.count(F.lit(1)) - F.count_distinct(column)


def _outside(column: str, values) -> Column:
    return F.count_if(~F.coalesce(F.col(column).isin(*values), F.lit(False)))


def _discount_outside() -> Column:
    return F.count_if((F.col("discount_percent") < 0) | (F.col("discount_percent") > 100))


def staged_checks(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """The zero-expected checks on staged tables, one row per check and one pass over each table.

    The tables are read more than once, as parents of others too, so they should be written ones.
    """
    items = Q.with_parent(Q.with_parent(items, "order_id", orders, "_has_order"), "product_id", products, "_has_product")
    orders = Q.with_parent(orders, "customer_id", customers, "_has_customer", "signup_date")
    parts = [
        Q.count_checks(customers, {
            "duplicate_customer_id": _rows_less_distinct("customer_id"),
            "duplicate_email": _rows_less_distinct("email"),
            "invalid_email": F.count_if(~full_match("email", EMAIL_PATTERN)),
            "null_customer_name": F.count_if(F.col("customer_name").isNull())}),
        Q.count_checks(products, {
            "negative_price": F.count_if(F.col("price") < 0),
            "negative_cost": F.count_if(F.col("cost") < 0),
            "category_domain": _outside("category", CATEGORIES)}),
        Q.count_checks(orders, {
            "orphan_order_customer": F.count_if(~F.col("_has_customer")),
            "order_before_signup": F.count_if(F.col("order_date") < F.col("signup_date")),
            "status_domain": _outside("order_status", ORDER_STATUSES)}),
        Q.count_checks(items, {
            "orphan_item_order": F.count_if(~F.col("_has_order")),
            "orphan_item_product": F.count_if(~F.col("_has_product")),
            "discount_out_of_range": _discount_outside()}),
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failed_rows") == 0)


def contract_checks(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Declared keys, uniqueness, required fields, references, value checks and text lengths, in one pass over each table.

    As with ``staged_checks``, the tables should be written ones.
    """
    def pk(key):
        return _rows_less_distinct(key) + F.count_if(F.col(key).isNull())

    def longer(c, n):
        return F.count_if(F.char_length(c) > n)

    def nulls(*cols):
        return F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))

    with_customer = Q.with_parent(orders, "customer_id", customers, "_has_customer")
    with_both = Q.with_parent(Q.with_parent(items, "order_id", orders, "_has_order"), "product_id", products, "_has_product")
    checks = {
        "customers": (customers, {
            "pk": pk("customer_id"),
            "unique_email": _rows_less_distinct("email"),
            "not_null": nulls("customer_name", "email", "signup_date"),
            "len_customer_name": longer("customer_name", 200),
            "len_email": longer("email", 200),
            "len_country": longer("country", 100),
            "len_segment": longer("customer_segment", 20)}),
        "products": (products, {
            "pk": pk("product_id"),
            "not_null": nulls("product_name", "category", "price", "cost"),
            "price_nonneg": F.count_if(F.col("price") < 0),
            "cost_nonneg": F.count_if(F.col("cost") < 0),
            "len_product_name": longer("product_name", 200),
            "len_category": longer("category", 50)}),
        "orders": (with_customer, {
            "pk": pk("order_id"),
            "not_null": nulls("customer_id", "order_date", "order_status", "total_amount"),
            "fk_customer": F.count_if(~F.col("_has_customer")),
            "amount_nonneg": F.count_if(F.col("total_amount") < 0)}),
        "order_items": (with_both, {
            "pk": pk("order_item_id"),
            "not_null": nulls("order_id", "product_id", "quantity", "unit_price"),
            "fk_order": F.count_if(~F.col("_has_order")),
            "fk_product": F.count_if(~F.col("_has_product")),
            "quantity_pos": F.count_if(F.col("quantity") <= 0),
            "price_nonneg": F.count_if(F.col("unit_price") < 0),
            "discount_range": _discount_outside()}),
    }
    out = reduce(DataFrame.unionByName, [Q.count_checks(df, rules).select(F.lit(table).alias("table_name"), "*")
                                         for table, (df, rules) in checks.items()])
    return (out.withColumnRenamed("check_name", "constraint_name").withColumnRenamed("failed_rows", "violations")
            .withColumn("passed", F.col("violations") == 0))


def layer_comparison(raw: DataFrame, staged: DataFrame) -> DataFrame:
    def stats(df, layer):
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("customer_id").alias("distinct_ids"),
                      F.count_distinct("email").alias("distinct_emails"),
                      F.count_if(F.col("customer_name").isNull()).alias("null_names")) \
            .select(F.lit(layer).alias("layer"), "*")
    return stats(raw, "raw").unionByName(stats(staged, "staging"))


def revenue_reconciliation(orders: DataFrame, items: DataFrame, mart: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Daily revenue from staging against the daily mart, per day and in total."""
    staging = (completed_lines(orders, items).groupBy("order_date")
               .agg(money(F.sum("revenue")).alias("staging_revenue")))
    m = mart.select("order_date", F.col("total_revenue").alias("mart_revenue"))
    days = staging.join(m, "order_date", "full")
    total = days.agg(F.sum("staging_revenue").cast("decimal(15,2)").alias("staging_revenue"),
                     F.sum("mart_revenue").cast("decimal(15,2)").alias("mart_revenue")) \
        .select(F.lit(None).cast("date").alias("order_date"), "staging_revenue", "mart_revenue")
    both = days.select("order_date", "staging_revenue", "mart_revenue").unionByName(total)
    diff = (F.col("staging_revenue") - F.col("mart_revenue")).cast("decimal(16,2)")
    status = (F.when(F.col("mart_revenue").isNull(), "missing_in_mart")
              .when(F.col("staging_revenue").isNull(), "missing_in_staging")
              .when(F.abs(diff) <= F.lit(tolerance), "ok").otherwise("mismatch"))
    return both.select("order_date", "staging_revenue", "mart_revenue", diff.alias("difference"), status.alias("status"))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of each column, as doubles, from one aggregation."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                                        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                               for i, c in enumerate(columns)]))
    return one.select(rows.alias("r")).select("r.*")


def distribution_check(df: DataFrame, column: str, expected_mean: float, expected_std: float,
                       tolerance: float = 0.1) -> DataFrame:
    x = F.col(column).cast("double")
    one = df.agg(F.avg(x).alias("actual_mean"), F.stddev_samp(x).alias("actual_std"))
    mean_dev = F.abs(F.col("actual_mean") - expected_mean) / F.lit(expected_mean)
    std_dev = F.abs(F.col("actual_std") - expected_std) / F.lit(expected_std)
    return one.select("actual_mean", "actual_std", mean_dev.alias("mean_deviation"), std_dev.alias("std_deviation"),
                      F.coalesce((mean_dev <= tolerance) & (std_dev <= tolerance), F.lit(False)).alias("passed"))


def status_transitions(orders: DataFrame) -> DataFrame:
    """How orders that first landed as pending end up, per channel and order month.

    Each order's first and last landed status come from ``min_by`` / ``max_by``
    on the landing date, taken where the landings of an order meet. Statuses are
    compared after trimming and lower-casing, since re-landed rows vary in
    case and spacing; a landing without a status does not change the known
    status.
    """
    status = F.lower(F.trim(F.col("order_status")))
    key = F.struct("landing_date", "source_file")
    # Landings without a status are skipped: the ordering is NULL there, which min_by and max_by ignore.
    status_key = F.when(status.isNotNull(), key)
    per_order = (spread(orders.where(F.col("order_id").isNotNull()), "order_id")
                 .groupBy("order_id").agg(
                     F.min_by(status, status_key).alias("first_status"),
                     F.max_by(status, status_key).alias("last_status"),
                     F.min_by("channel", key).alias("channel"), F.min_by("order_date", key).alias("order_date")))
    pending = per_order.where((F.col("first_status") == "pending") & F.col("order_date").isNotNull())
    last = F.col("last_status")
    out = pending.groupBy("channel", F.date_format("order_date", "yyyy-MM").alias("order_month")).agg(
        F.count(F.lit(1)).alias("first_pending"),
        F.count_if(last == "completed").alias("ended_completed"),
        F.count_if(last == "cancelled").alias("ended_cancelled"),
        F.count_if(last == "returned").alias("ended_returned"),
        F.count_if(last == "pending").alias("still_pending"))
    return out.withColumn("completion_pct", pct("ended_completed", "first_pending"))


def feed_rules(feeds) -> dict:
    """The rules that landed feeds are checked against, by dataset and name."""
    customers, products, orders, items = feeds.customer_feed, feeds.product_feed, feeds.order_feed, feeds.order_line_feed
    not_completed = ~F.coalesce(F.col("order_status") == "completed", F.lit(False))
    return {
        "customers": (customers, {
            "phone_format": Q.matches(customers, "phone", PHONE_PATTERN),
            "signup_by_landing": Q.holds("signup_by_landing", F.col("signup_date") <= F.col("landing_date"))}),
        "products": (products, {
            "price_covers_cost": Q.holds("price_covers_cost", F.col("price") >= F.col("cost")),
            "price_outliers": Q.outliers_iqr(products, "price")}),
        "orders": (orders, {
            "customer_id_type": Q.has_type(orders, "customer_id", "int"),
            "completed_positive": Q.holds("completed_positive", not_completed | (F.col("total_amount") > 0)),
            "total_amount_outliers": Q.outliers_iqr(orders, "total_amount")}),
        "order_items": (items, {
            "quantity_positive": Q.holds("quantity_positive", F.col("quantity") > 0),
            "unit_price_positive": Q.holds("unit_price_positive", F.col("unit_price") > 0),
            "unit_price_outliers": Q.outliers_iqr(items, "unit_price")}),
    }
