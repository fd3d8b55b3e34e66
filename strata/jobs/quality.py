"""Quality, profiling and reconciliation jobs over the raw feeds and the staged tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import feeds, publish, staged, written_staging
from strata.jobs.layers import STEP_SCHEMA
from strata.operators.dedupe import keep_unique_keys
from strata.operators import quality as Q
from strata.operators.quantiles import exact_quantiles
from strata.plans import checks as C
from strata.plans import marts
from strata.plans.staging import customer_step_report, stage_orders
from strata.session import new_run_folder, shared_root
from strata.sources.feeds import SCHEMAS


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return C.column_profile(feeds(spark, folder).customer_feed)


def completeness_threshold(spark: SparkSession, folder: str, threshold: float = 0.95) -> DataFrame:
    return C.completeness(feeds(spark, folder).customer_feed, threshold)


def key_skew_profile(spark: SparkSession, folder: str) -> DataFrame:
    return C.key_skew_profile(feeds(spark, folder).order_line_feed, "product_id")


#: Tables of the landing area itself; customer profiles are another system's export.
AUDITED = [name for name in SCHEMAS if name != "customer_profile_feed"]


def table_audit(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder)
    return C.table_audit(spark, AUDITED, lambda name: spark.read.parquet(f.path(name)))


def schema_compare(spark: SparkSession, folder: str) -> DataFrame:
    f = feeds(spark, folder)
    return C.schema_compare(spark, f.order_feed.schema, staged(spark, folder).orders.table.schema)


def duplicate_flags(spark: SparkSession, folder: str) -> DataFrame:
    return C.duplicate_flags(feeds(spark, folder).order_feed)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return C.late_arrival_profile(feeds(spark, folder).order_feed)


def dedupe_keep_none(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose item id occurs exactly once."""
    return keep_unique_keys(feeds(spark, folder).order_line_feed, "order_item_id")


def issue_tagging(spark: SparkSession, folder: str) -> DataFrame:
    return C.issue_tags(feeds(spark, folder).customer_feed)


def rule_validation_report(spark: SparkSession, folder: str, assert_all: bool = False) -> DataFrame:
    raw = feeds(spark, folder).customer_feed
    return C.rule_report(spark, raw, C.customer_rules(raw), assert_all)


def quality_report_grade(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 1, 1), target: str | None = None) -> DataFrame:
    """Score and grade of the raw order rows; each row's flags are kept as the table ``order_row_flags`` under ``target``."""
    flags = C.order_row_flags(feeds(spark, folder).order_feed, as_of)
    return C.quality_grade(publish(flags, f"{target or new_run_folder(spark, 'quality')}/order_row_flags"))


def quality_publish(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 1, 1), history: str | None = None) -> DataFrame:
    """Rows written split by pass flag; the one-row report appended to a history with its run time.

    All runs share one history, by default in the folder for written tables.
    """
    root = new_run_folder(spark, "quality")
    history = history or f"{shared_root(spark)}/order_quality_history"
    flagged = C.order_row_flags(feeds(spark, folder).order_feed, as_of)
    flagged.write.mode("overwrite").partitionBy("is_quality_pass").parquet(f"{root}/order_rows")
    report = C.quality_grade(flagged).withColumn("run_ts", F.current_timestamp())
    report.write.mode("append").parquet(history)
    written = spark.read.parquet(f"{root}/order_rows")
    return written.groupBy("is_quality_pass").agg(F.count(F.lit(1)).alias("row_count"))


def timeliness_check(spark: SparkSession, folder: str) -> DataFrame:
    return C.timeliness(feeds(spark, folder).basket_feed)


def type_conversion_report(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Converted, empty and failed fields per typed column; ``strict`` raises on any failure."""
    report = C.conversion_report(feeds(spark, folder).employee_csv_lines)
    if strict:
        failed = report.agg(F.sum("failed")).first()[0] or 0
        if failed:
            raise ValueError(f"{failed} fields failed to convert")
    return report


def csv_quarantine_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Good staff CSV rows to staging, malformed lines with file and line number to an error table.

    The numbers of both, counted while the good rows are written, go to the table ``load_counts``.
    """
    root = target or new_run_folder(spark, "csv_load")
    counts = Observation()
    parsed = C.typed_csv(feeds(spark, folder).employee_csv_lines).observe(
        counts, F.count_if("is_good").alias("good_lines"), F.count_if(~F.col("is_good")).alias("bad_lines"))
    good = parsed.where("is_good").select("id", "name", "email", "department", "salary", "age", "hire_date",
                                          "source_file", "line_no")
    bad = parsed.where(~F.col("is_good")).select("source_file", "line_no", F.col("line").alias("raw_text"))
    staged_rows = publish(good, f"{root}/staging_employees")
    publish(bad, f"{root}/employee_errors")
    publish(spark.createDataFrame([counts.get]), f"{root}/load_counts")
    return staged_rows


def layer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return C.layer_comparison(feeds(spark, folder).customer_feed, staged(spark, folder).customers.table)


def staged_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-expected checks of the staged tables, which are written first and then read by all checks."""
    tables = written_staging(spark, folder, f"{new_run_folder(spark, 'quality')}/staging")
    return C.staged_checks(tables["customers"], tables["products"], tables["orders"], tables["order_items"])


def data_contract_enforcement(spark: SparkSession, folder: str, raise_on_failure: bool = False) -> DataFrame:
    """Contract report written first; staging tables published only when every constraint holds.

    Until then they are candidates, written once and read by all checks.
    """
    root = new_run_folder(spark, "contract")
    tables = written_staging(spark, folder, f"{root}/candidates")
    report = publish(C.contract_checks(tables["customers"], tables["products"], tables["orders"],
                                       tables["order_items"]), f"{root}/contract_report")
    failures = report.where(~F.col("passed")).count()
    if failures == 0:
        for name, df in tables.items():
            publish(df, f"{root}/staging/{name}")
    elif raise_on_failure:
        raise RuntimeError(f"{failures} constraints violated; staging tables not published")
    return report


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, out and removed per customer staging step, observed while the table is written."""
    result = staged(spark, folder, observe=True).customers
    publish(result.table, f"{new_run_folder(spark, 'staging')}/customers")
    return spark.createDataFrame(customer_step_report(result), STEP_SCHEMA)


def _order_counters() -> dict:
    status = F.col("order_status")
    return {
        "rows": F.lit(True),
        "status_completed": status == "completed",
        "status_pending": status == "pending",
        "status_cancelled": status == "cancelled",
        "status_returned": status == "returned",
        "status_other": status.isNotNull() & ~status.isin("completed", "pending", "cancelled", "returned"),
        "status_null": status.isNull(),
        "customer_null": F.col("customer_id").isNull(),
        "amount_null": F.col("total_amount").isNull(),
        "amount_negative": F.col("total_amount") < 0,
    }


def run_metrics_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Status and defect counters of raw orders, collected by the staging run itself."""
    f = feeds(spark, folder)
    counters = _order_counters()
    obs = Observation()
    observed = f.order_feed.observe(obs, *[F.count_if(F.coalesce(c, F.lit(False))).alias(n)
                                           for n, c in counters.items()])
    customers = staged(spark, folder).customers.table
    publish(stage_orders(observed, customers).table, f"{new_run_folder(spark, 'staging')}/orders")
    values = obs.get
    return spark.createDataFrame([(n, int(values[n])) for n in counters], "counter string, value bigint")


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated quartiles and 95th percentile of staged amounts per channel."""
    orders = staged(spark, folder).orders.table
    q = exact_quantiles(orders, "total_amount", {"p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95}, ["channel"])
    return q.select("channel", *[F.col(c).cast("double").alias(c) for c in ("p25", "median", "p75", "p95")])


def approx_order_percentiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based quartiles and 95th percentile per channel: observed values, bounded memory."""
    orders = staged(spark, folder).orders.table
    q = orders.groupBy("channel").agg(
        F.percentile_approx("total_amount", [0.25, 0.5, 0.75, 0.95], accuracy).alias("q"))
    return q.select("channel", *[F.col("q")[i].cast("decimal(10,2)").alias(n)
                                 for i, n in enumerate(("p25", "median", "p75", "p95"))])


def approx_distinct_customers(spark: SparkSession, folder: str, rsd: float = 0.05) -> DataFrame:
    """Buyers per month, counted and estimated.

    Each buyer of a month is kept once first. Repeats change neither figure, and so
    there is one sketch for each month, not one for each buyer.
    """
    buyers = staged(spark, folder).orders.table.select(F.date_format("order_date", "yyyy-MM").alias("year_month"), "customer_id").distinct()
    return (buyers.groupBy("year_month")
            .agg(F.count("customer_id").alias("exact_customers"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


def order_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A sample of staged orders by a seeded hash of their id: the same orders however the rows are laid out."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "order_id"), F.lit(1_000_000))
    return staged(spark, folder).orders.table.where(draw < int(fraction * 1_000_000))


def describe_stats(spark: SparkSession, folder: str) -> DataFrame:
    items = staged(spark, folder).order_items.table
    return C.describe(items, ["quantity", "unit_price", "discount_percent", "line_total"])


def distribution_check(spark: SparkSession, folder: str, expected_mean: float = 4000.0,
                       expected_std: float = 2700.0, tolerance: float = 0.1) -> DataFrame:
    return C.distribution_check(staged(spark, folder).orders.table, "total_amount", expected_mean, expected_std,
                                tolerance)


def revenue_reconciliation(spark: SparkSession, folder: str, tolerance: float = 0.01, mart: DataFrame | None = None) -> DataFrame:
    """Daily revenue in staging against the published sales mart, or against one built and written now."""
    s = staged(spark, folder)
    if mart is None:
        mart = publish(marts.daily_sales(s.orders.table, s.order_items.table), f"{new_run_folder(spark, 'marts')}/daily_sales")
    return C.revenue_reconciliation(s.orders.table, s.order_items.table, mart, tolerance)


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and month: orders first landed as pending and the status they ended in."""
    return C.status_transitions(feeds(spark, folder).order_feed)


def feed_rule_report(spark: SparkSession, folder: str, assert_all: bool = False, target: str | None = None) -> DataFrame:
    """Type, phone, outlier and free-condition rules over four feeds, with the five worst rules of all.

    The report and a summary for each feed are written to ``target`` (a new folder by default). With ``assert_all``, a failed rule then stops the job.
    """
    root = target or new_run_folder(spark, "feed_rules")
    report = publish(Q.check_tables(C.feed_rules(feeds(spark, folder))), f"{root}/report")
    publish(Q.summarize_checks(report), f"{root}/summary")
    if assert_all and (failed := [f"{r.dataset}.{r.rule}" for r in report.where("NOT passed").collect()]):
        raise Q.ValidationError("failed rules: " + ", ".join(sorted(failed)))
    return report.select("dataset", "rule", "failed_rows", "passed", "worst_rank")
