"""Laws of the raw layer and of the latest-wins merge."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from conftest import data_root
from strata.plans.raw import RawLayer
from strata.plans.upsert import merge_latest
from strata.sources.feeds import read_feed

TS = dt.datetime(2026, 2, 1, 3, 0, 0)


def counts(raw, table):
    return sorted(raw.partition_counts(table).select("partition_date", "row_count").collect())


def test_rerun_adds_nothing_and_restart_matches_one_run(spark):
    folder = f"{data_root()}/sf0.001"
    orders = read_feed(spark, folder, "order_feed")
    one = RawLayer(spark, tempfile.mkdtemp(prefix="raw-one-"))
    one.ingest("orders", orders, dt.date(2026, 1, 31), TS)
    assert one.ingest("orders", orders, dt.date(2026, 1, 31), TS) == []
    # A run stopped after part of the dates, then restarted with the full run date.
    two = RawLayer(spark, tempfile.mkdtemp(prefix="raw-two-"))
    two.ingest("orders", orders, dt.date(2024, 6, 30), TS)
    two.ingest("orders", orders, dt.date(2026, 1, 31), TS)
    assert counts(one, "orders") == counts(two, "orders")
    want = sorted(orders.groupBy(F.col("landing_date").alias("partition_date")).count().collect())
    assert [tuple(r) for r in counts(one, "orders")] == [tuple(r) for r in want]


def test_half_written_date_is_replaced_on_restart(spark, monkeypatch):
    folder = f"{data_root()}/sf0.001"
    orders = read_feed(spark, folder, "order_feed")
    raw = RawLayer(spark, tempfile.mkdtemp(prefix="raw-partial-"))
    first_day = orders.agg(F.min("landing_date")).first()[0]
    # Simulate a stopped run: a real ingest of part of one date, whose log is then taken for another table's.
    raw.ingest("orders", orders.where(F.col("landing_date") == first_day).limit(1), dt.date(2026, 1, 31), TS)
    stopped = RawLayer(spark, raw.root)
    monkeypatch.setattr(RawLayer, "log_path", property(lambda layer: f"{layer.root}/_log_of_whole_runs"))
    raw = stopped
    raw.ingest("orders", orders, dt.date(2026, 1, 31), TS)
    got = dict(raw.partition_counts("orders").select("partition_date", "row_count").collect())
    assert got[first_day] == orders.where(F.col("landing_date") == first_day).count()


def test_refresh_and_reload_touch_only_their_target(spark):
    folder = f"{data_root()}/sf0.001"
    raw = RawLayer(spark, tempfile.mkdtemp(prefix="raw-refresh-"))
    orders, items = read_feed(spark, folder, "order_feed"), read_feed(spark, folder, "order_line_feed")
    raw.ingest("orders", orders, dt.date(2026, 1, 31), TS)
    raw.ingest("order_items", items, dt.date(2026, 1, 31), TS)
    before = counts(raw, "order_items")
    raw.refresh("orders", orders.limit(0), TS)
    assert raw.read("orders").count() == 0
    assert counts(raw, "order_items") == before
    start, end = dt.date(2025, 3, 1), dt.date(2025, 3, 31)
    raw.reload_range("order_items", items, start, end, TS)
    raw.reload_range("order_items", items, start, end, TS)
    assert counts(raw, "order_items") == before


def test_merge_is_idempotent_and_split_free(spark):
    folder = f"{data_root()}/sf0.001"
    feed = read_feed(spark, folder, "customer_feed")
    payload = ["customer_name", "email", "phone", "country", "signup_date", "customer_segment"]
    cols = ["customer_id", *payload, "first_landing_date", "last_landing_date", "versions"]
    whole = merge_latest(None, feed, "customer_id", payload).select(*cols)
    cut = dt.date(2025, 1, 1)
    early = merge_latest(None, feed.where(F.col("landing_date") < cut), "customer_id", payload)
    split = merge_latest(early, feed.where(F.col("landing_date") >= cut), "customer_id", payload)
    again = merge_latest(split, feed.where(F.col("landing_date") >= cut), "customer_id", payload)
    assert sorted(whole.collect()) == sorted(split.select(*cols).collect()) == sorted(again.select(*cols).collect())


def test_versioned_table_resumes_from_last_complete_version(spark):
    from strata.plans.upsert import VersionedTable
    folder = f"{data_root()}/sf0.001"
    feed = read_feed(spark, folder, "order_feed")
    payload = ["customer_id", "order_date", "order_status", "channel", "total_amount"]
    root = tempfile.mkdtemp(prefix="versions-")
    table = VersionedTable(spark, root)
    table.merge(feed.where(F.year("landing_date") == 2024), "order_id", payload)
    resumed = VersionedTable(spark, root)
    assert resumed.version == 1
    merged = resumed.merge(feed.where(F.year("landing_date") > 2024), "order_id", payload)
    whole = merge_latest(None, feed, "order_id", payload)
    cols = ["order_id", *payload, "last_landing_date", "versions"]
    assert sorted(merged.select(*cols).collect()) == sorted(whole.select(*cols).collect())


def test_a_second_run_on_the_same_tables_changes_nothing(spark, tiny):
    from strata.jobs import ingest
    for job in (ingest.raw_ingest_landing, ingest.customer_latest_upsert, ingest.order_state_upsert):
        target = tempfile.mkdtemp(prefix="again-")
        first = sorted(map(str, job(spark, tiny, target=target).collect()))
        assert sorted(map(str, job(spark, tiny, target=target).collect())) == first


def test_merges_keep_rows_without_a_key(spark):
    rows = [(None, "a", dt.date(2024, 1, 1)), (None, "b", dt.date(2024, 1, 2)), (1, "c", dt.date(2024, 1, 1))]
    batch = spark.createDataFrame(rows, "id long, v string, landing_date date")
    assert {(r.id, r.v, r.versions) for r in merge_latest(None, batch, "id", ["v"]).collect()} == {(None, "b", 2), (1, "c", 1)}
