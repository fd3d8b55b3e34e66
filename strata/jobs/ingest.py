"""Ingest and pipeline jobs: raw layer loads, refreshes, backfills, merges and the full run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import feeds
from strata.operators.dedupe import first_per_key
from strata.plans.pipeline import assert_flow, flow_checks, run_pipeline, summary_frame
from strata.plans.raw import RawLayer
from strata.plans.staging import build_staging
from strata.plans.upsert import VersionedTable
from strata.session import new_run_folder
from strata.sources.feeds import RAW_FEEDS

RUN_DATE = dt.date(2026, 1, 31)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _ingest_all(spark: SparkSession, folder: str, raw: RawLayer, run_date: dt.date = RUN_DATE,
               run_ts: dt.datetime | None = None) -> dict:
    f = feeds(spark, folder)
    run_ts = run_ts or dt.datetime.now()
    return {t: raw.ingest(t, getattr(f, feed), run_date, run_ts) for t, feed in RAW_FEEDS.items()}


def raw_ingest_landing(spark: SparkSession, folder: str, run_date: dt.date = RUN_DATE, target: str | None = None) -> DataFrame:
    """Load every feed into the raw layer by landing date and report rows and files per partition.

    Dates that the layer under ``target`` already has are skipped; without one, a new layer is started.
    """
    raw = RawLayer(spark, target or new_run_folder(spark, "raw"))
    _ingest_all(spark, folder, raw, run_date)
    return _union([raw.partition_counts(t) for t in RAW_FEEDS])


def raw_full_refresh(spark: SparkSession, folder: str, table: str = "orders") -> DataFrame:
    """Replace one raw table with all its landed rows; the others keep their contents."""
    raw = RawLayer(spark, f"{new_run_folder(spark, 'raw')}")
    _ingest_all(spark, folder, raw)
    raw.refresh(table, getattr(feeds(spark, folder), RAW_FEEDS[table]), dt.datetime.now())
    return raw.partition_counts(table).select("partition_date", "row_count")


def backfill_date_range(spark: SparkSession, folder: str, start: dt.date = dt.date(2025, 3, 1),
                        end: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Reload raw partitions in [start, end], then rebuild staging and marts from the whole raw layer."""
    root = new_run_folder(spark, "backfill")
    raw = RawLayer(spark, f"{root}/raw")
    _ingest_all(spark, folder, raw)
    f = feeds(spark, folder)
    run_ts = dt.datetime.now()
    for table, feed in RAW_FEEDS.items():
        raw.reload_range(table, getattr(f, feed), start, end, run_ts)
    summary = run_pipeline(spark, folder, root, layers=("staging", "prod"), run_ts=run_ts)
    if summary.failed:
        raise RuntimeError(f"rebuild stopped at {summary.failed}: {summary.rows[-1][3]}")
    counts = _union([raw.partition_counts(t) for t in RAW_FEEDS])
    return (counts.where(F.col("partition_date").between(F.lit(start), F.lit(end)))
            .select("raw_table", "partition_date", "row_count"))


def ingest_metadata_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawLayer(spark, f"{new_run_folder(spark, 'raw')}")
    _ingest_all(spark, folder, raw)
    return _union([raw.metadata(t) for t in RAW_FEEDS])


def layer_flow_validation(spark: SparkSession, folder: str, exit_on_failure: bool = False) -> DataFrame:
    """Per layer and table: rows and non-empty check; plus the raw-to-staging customer loss.

    With ``exit_on_failure`` a failed check ends the process with status 1, for schedulers.
    """
    raw = RawLayer(spark, f"{new_run_folder(spark, 'raw')}")
    _ingest_all(spark, folder, raw)
    staged = build_staging(raw.read("customers"), raw.read("products"), raw.read("orders"),
                           raw.read("order_items")).tables()
    raw_tables = {t: (lambda t=t: raw.read(t)) for t in RAW_FEEDS}
    staged_tables = {t: (lambda d=df: d) for t, df in staged.items()}
    report = flow_checks(spark, raw_tables, staged_tables)
    if exit_on_failure:
        assert_flow(report)
    return report


def full_etl_run(spark: SparkSession, folder: str, layers=("raw", "staging", "prod"), target: str | None = None) -> DataFrame:
    """Run the layers under ``target``, a new folder by default; a later run there adds new dates and rebuilds the rest."""
    summary = run_pipeline(spark, folder, target or new_run_folder(spark, "pipeline"), layers)
    return summary_frame(spark, summary)


def bronze_silver_append(spark: SparkSession, folder: str, batch: str = "month") -> DataFrame:
    """Landed orders to bronze by landing date, unseen order ids appended to silver, gold per customer-day.

    Landing dates are taken in ascending order in batches of a calendar
    ``batch`` ('day', 'month' or 'year'); inside a batch each order id keeps
    its earliest landing, so silver holds every order's earliest landed row
    whatever the batch size.
    """
    root = new_run_folder(spark, "medallion")
    orders = feeds(spark, folder).order_feed
    orders.write.mode("overwrite").partitionBy("landing_date").parquet(f"{root}/bronze")
    bronze = spark.read.schema(orders.schema).parquet(f"{root}/bronze")
    fmt = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}[batch]
    batches = sorted(r[0] for r in bronze.select(F.date_format("landing_date", fmt)).distinct().collect())
    silver_path = f"{root}/silver"
    have_silver = False
    for label in batches:
        rows = bronze.where(F.date_format("landing_date", fmt) == label)
        fresh = first_per_key(rows, "order_id", ["landing_date"])
        if have_silver:
            seen = spark.read.schema(orders.schema).parquet(silver_path).select("order_id")
            fresh = fresh.join(seen, "order_id", "left_anti")
        fresh.write.mode("append").parquet(silver_path)
        have_silver = True
    silver = spark.read.schema(orders.schema).parquet(silver_path)
    gold = (silver.groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))
    gold.write.mode("overwrite").parquet(f"{root}/gold")
    return spark.read.parquet(f"{root}/gold")


CUSTOMER_PAYLOAD = ["customer_name", "email", "phone", "country", "signup_date", "customer_segment"]
ORDER_PAYLOAD = ["customer_id", "order_date", "order_status", "channel", "total_amount"]


def _merge_by_year(spark: SparkSession, feed: DataFrame, key: str, payload: list[str], job: str, target: str | None) -> DataFrame:
    table = VersionedTable(spark, target or new_run_folder(spark, job))
    years = sorted(r[0] for r in feed.select(F.year("landing_date")).distinct().collect())
    current = None
    for year in years:
        current = table.merge(feed.where(F.year("landing_date") == year), key, payload)
    return current


def customer_latest_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Current customers: each id's latest landed row, its first and last landing date and versions.

    Merges into the table under ``target``; without one, a new table is started.
    """
    merged = _merge_by_year(spark, feeds(spark, folder).customer_feed, "customer_id", CUSTOMER_PAYLOAD,
                            "customers_current", target)
    return merged.select("customer_id", *CUSTOMER_PAYLOAD, "first_landing_date", "last_landing_date", "versions")


def order_state_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Current orders: each order's latest landed status and amount, last landing date and versions.

    Merges into the table under ``target``; without one, a new table is started.
    """
    merged = _merge_by_year(spark, feeds(spark, folder).order_feed, "order_id", ORDER_PAYLOAD, "orders_current", target)
    return merged.select("order_id", *ORDER_PAYLOAD, "last_landing_date", "versions")
