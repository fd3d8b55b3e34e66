"""Jobs that write tables: reloads, reruns, lossless exports and steps that must fail loudly."""

import datetime as dt

import pytest

from strata.jobs import ingest, quality
from strata.operators.hierarchy import walk_tree
from strata.plans.raw import RawLayer
from strata.sources.feeds import Feeds

RUN, NOW = dt.date(2026, 1, 31), dt.datetime(2026, 2, 1)


def test_ingest_after_an_empty_refresh_loads_everything_again(spark, tiny, tmp_path):
    feed = Feeds(spark, tiny).order_feed
    raw = RawLayer(spark, str(tmp_path))
    assert raw.ingest("orders", feed, RUN, NOW)
    assert raw.ingest("orders", feed, RUN, NOW) == []
    raw.refresh("orders", feed.limit(0), NOW)
    assert raw.read("orders").count() == 0
    raw.ingest("orders", feed, RUN, NOW)
    assert raw.read("orders").count() == feed.count()


def test_reload_empties_dates_that_the_feed_no_longer_has(spark, tiny, tmp_path):
    feed = Feeds(spark, tiny).order_feed
    first, last = dt.date(2025, 3, 1), dt.date(2025, 3, 5)
    raw = RawLayer(spark, str(tmp_path), rows_per_file=3)  # so few that dates are split
    raw.ingest("orders", feed, RUN, NOW)
    total = raw.read("orders").count()
    inside = feed.where(feed.landing_date.between(first, last)).count()
    assert inside > 0 and total == feed.count()
    raw.reload_range("orders", feed.where(feed.landing_date > last), first, last, NOW)
    assert raw.read("orders").count() == total - inside


def test_layers_run_alone_on_the_layer_below(spark, tiny, tmp_path):
    with pytest.raises(ValueError, match="raw layer first"):
        ingest.full_etl_run(spark, tiny, ("staging",), str(tmp_path))
    counts = lambda layers: {(r.layer, r.table_name): r.rows for r in ingest.full_etl_run(spark, tiny, layers, str(tmp_path)).collect()}
    raw = counts(("raw",))
    with pytest.raises(ValueError, match="staging layer first"):
        counts(("prod",))
    assert counts(("staging",)) == counts(("staging",))
    assert counts(("raw",)) == raw


def test_tree_walk_returns_the_whole_tree_or_raises(spark):
    chain = spark.createDataFrame([(k, k - 1 if k > 1 else None) for k in range(1, 6)], "id int, parent int")
    assert walk_tree(chain, "id", "parent").count() == 5
    with pytest.raises(RuntimeError, match="3 levels"):
        walk_tree(chain, "id", "parent", max_depth=3)


def test_quality_jobs_keep_their_side_outputs(spark, tiny, tmp_path):
    for runs in (1, 2):
        quality.quality_publish(spark, tiny, history=f"{tmp_path}/history").collect()
        assert spark.read.parquet(f"{tmp_path}/history").count() == runs
    good = quality.csv_quarantine_load(spark, tiny, target=f"{tmp_path}/csv").count()
    bad = spark.read.parquet(f"{tmp_path}/csv/employee_errors").count()
    assert spark.read.parquet(f"{tmp_path}/csv/load_counts").first().asDict() == {"good_lines": good, "bad_lines": bad}
    quality.quality_report_grade(spark, tiny, target=str(tmp_path)).collect()
    assert spark.read.parquet(f"{tmp_path}/order_row_flags").count() == Feeds(spark, tiny).order_feed.count()


def test_contract_job_can_fail_after_its_report(spark, tiny):
    failed = quality.data_contract_enforcement(spark, tiny).where("not passed").count()
    assert failed
    with pytest.raises(RuntimeError, match=f"{failed} constraints"):
        quality.data_contract_enforcement(spark, tiny, raise_on_failure=True)


def test_sample_does_not_depend_on_the_layout(spark, tiny):
    ids = lambda: sorted(r.order_id for r in quality.order_sample(spark, tiny).collect())
    first = ids()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert ids() == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
