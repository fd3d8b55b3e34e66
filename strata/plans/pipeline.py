"""The three-layer pipeline: raw ingest, staging, marts, in order.

``run_pipeline`` chains Spark jobs; it is not a scheduler. Each table is
written in turn; the first failure stops the run, so later tables and
layers keep their previous contents, and the summary tells which table
failed. Staging and marts are written to new folders and only then read by
the next layer, so no job reads a path that is being overwritten.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import marts as M
from strata.plans.raw import RawLayer, is_missing, table_exists
from strata.plans.staging import build_staging, stage_order_items, stage_orders
from strata.sources.feeds import RAW_FEEDS, Feeds

LAYERS = ("raw", "staging", "prod")
STAGING_TABLES = ("customers", "products", "orders", "order_items")


@dataclass
class RunSummary:
    rows: list = field(default_factory=list)
    failed: str | None = None

    def add(self, layer: str, table: str, rows: int | None, status: str, seconds: float) -> None:
        self.rows.append((layer, table, rows, status, seconds))


def _timed(summary: RunSummary, layer: str, table: str, action) -> bool:
    start = time.perf_counter()
    try:
        rows = action()
    except Exception as exc:  # the summary records the failure and the run stops
        summary.add(layer, table, None, f"failed: {type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}", time.perf_counter() - start)
        summary.failed = f"{layer}.{table}"
        return False
    summary.add(layer, table, rows, "success", time.perf_counter() - start)
    return True


def run_pipeline(spark: SparkSession, feed_folder: str, root: str, layers=LAYERS,
                 run_date: dt.date = dt.date(2026, 1, 31), as_of: dt.date = dt.date(2026, 1, 1),
                 run_ts: dt.datetime | None = None) -> RunSummary:
    """Run the chosen layers in order under ``root`` and report rows and seconds per table.

    A run replaces the tables of its layers, but raw rows are only added. A layer
    whose input was never built under ``root`` raises.
    """
    run_ts = run_ts or dt.datetime.now()
    feeds = Feeds(spark, feed_folder)
    raw = RawLayer(spark, f"{root}/raw")
    summary = RunSummary()

    def write(df: DataFrame, path: str) -> int:
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).count()

    if "raw" in layers:
        for table, feed in RAW_FEEDS.items():
            ok = _timed(summary, "raw", table, lambda t=table, f=feed: (
                raw.ingest(t, getattr(feeds, f), run_date, run_ts), raw.read(t).count())[1])
            if not ok:
                return summary
    if "staging" in layers:
        if missing := [t for t in RAW_FEEDS if not raw.exists(t)]:
            raise ValueError(f"no raw tables {', '.join(missing)} under {root}; run the raw layer first")
        staged = build_staging(raw.read("customers"), raw.read("products"), raw.read("orders"),
                               raw.read("order_items"))
        # Each staged table is written, then its parents are read back from the written copy.
        paths = {t: f"{root}/staging/{t}" for t in STAGING_TABLES}
        if not _timed(summary, "staging", "customers", lambda: write(staged.customers.table, paths["customers"])):
            return summary
        if not _timed(summary, "staging", "products", lambda: write(staged.products.table, paths["products"])):
            return summary
        customers = spark.read.parquet(paths["customers"])
        products = spark.read.parquet(paths["products"])
        orders_df = stage_orders(raw.read("orders"), customers).table
        if not _timed(summary, "staging", "orders", lambda: write(orders_df, paths["orders"])):
            return summary
        orders = spark.read.parquet(paths["orders"])
        items_df = stage_order_items(raw.read("order_items"), orders, products).table
        if not _timed(summary, "staging", "order_items", lambda: write(items_df, paths["order_items"])):
            return summary
    if "prod" in layers:
        if missing := [t for t in STAGING_TABLES if not table_exists(spark, f"{root}/staging/{t}")]:
            raise ValueError(f"no staging tables {', '.join(missing)} under {root}; run the staging layer first")
        tables = {t: spark.read.parquet(f"{root}/staging/{t}") for t in STAGING_TABLES}
        built = M.build_marts(tables["customers"], tables["products"], tables["orders"], tables["order_items"],
                              as_of)
        for name, df in built.items():
            if not _timed(summary, "prod", name, lambda d=df, n=name: write(d, f"{root}/prod/{n}")):
                return summary
    return summary


def summary_frame(spark: SparkSession, summary: RunSummary) -> DataFrame:
    return spark.createDataFrame(summary.rows, "layer string, table_name string, rows bigint, status string, "
                                               "seconds double")


def flow_checks(spark: SparkSession, raw_tables: dict, staged_tables: dict, max_loss: float = 0.20) -> DataFrame:
    """Tables present and non-empty per layer, plus the customer loss from raw to staging.

    ``raw_tables`` and ``staged_tables`` map names to a callable returning the
    table; a table that cannot be read counts as 0 rows and fails.
    """
    def rows_of(getter):
        try:
            return getter().count()
        except AnalysisException as exc:
            if not is_missing(exc):
                raise
            return 0

    rows = []
    counts = {}
    for layer, tables in (("raw", raw_tables), ("staging", staged_tables)):
        for name in STAGING_TABLES:
            n = rows_of(tables[name]) if name in tables else 0
            counts[(layer, name)] = n
            rows.append((layer, name, "table_rows", float(n), n > 0))
    raw_ids = raw_tables["customers"]().agg(F.count_distinct("customer_id")).first()[0] if counts["raw", "customers"] else 0
    loss = 1.0 - counts[("staging", "customers")] / raw_ids if raw_ids else 0.0
    rows.append(("flow", "customers", "customer_loss", float(loss), bool(raw_ids) and loss < max_loss))
    return spark.createDataFrame(rows, "layer string, table_name string, check_name string, value double, "
                                       "passed boolean")


def assert_flow(report: DataFrame) -> None:
    """Raise ``SystemExit(1)`` when any flow check failed, for use as a job's exit status."""
    if report.where(~F.col("passed")).limit(1).count():
        raise SystemExit(1)
