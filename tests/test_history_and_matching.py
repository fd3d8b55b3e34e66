"""Joins on time, record linkage, and tables that are kept between runs, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from strata.jobs import people
from strata.operators.asof import join_latest, join_valid
from strata.plans.history import HistoryTable, close_months
from strata.plans.people import person_ids


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_latest_earlier_fact_and_valid_version(spark):
    draw = random.Random(1)
    facts = {(k, draw.randrange(60)): draw.choice([None, 1, 2, 3]) for k in "abc" for _ in range(8)}
    events = [(i, "a" if i % 3 else draw.choice(["b", "c", "d", None]), None if i % 17 == 0 else draw.randrange(70)) for i in range(300)]
    left = spark.createDataFrame(events, "id int, k string, at int").repartition(3)
    right = spark.createDataFrame([(k, since, since + 5 if since % 2 else None, v) for (k, since), v in facts.items()], "k string, since int, until int, v int")

    def latest(key, at):
        earlier = [(since, v) for (k, since), v in facts.items() if k == key and at is not None and since <= at]
        return max(earlier, key=lambda x: x[0]) if earlier else None

    want = {i: latest(k, at) for i, k, at in events}
    got = {r.id: r.v for r in join_latest(left, right, "k", "at", "since", ["v"]).collect()}
    assert got == {i: w and w[1] for i, w in want.items()}
    valid = {r.id: r.v for r in join_valid(left, right, "k", "at", "since", "until", ["v"]).collect()}
    assert valid == {i: w[1] if w and (w[0] % 2 == 0 or at < w[0] + 5) else None for (i, _, at), w in zip(events, want.values())}


def test_history_is_the_same_for_any_batches_and_reruns(spark):
    draw = random.Random(2)
    rows = [(c, draw.choice(["x", "X", None]), day(n)) for c in range(12) for n in draw.sample(range(40), 9)]
    frame = lambda some: spark.createDataFrame(some, "customer_id long, country string, landing_date date")
    new = lambda: HistoryTable(spark, tempfile.mkdtemp(prefix="history-"), "customer_id", ["country"], buckets=4)
    whole = sorted(map(str, new().load(frame(rows)).collect()))
    table = new()
    assert table.read() is None and table.load(frame([])) is None
    draw.shuffle(rows)
    for batch in (rows[:50], rows[50:], rows[20:70]):
        got = table.load(frame(batch))
    assert sorted(map(str, got.collect())) == whole
    want = 0
    for c in range(12):
        own = [country for _, country, _ in sorted((r for r in rows if r[0] == c), key=lambda r: r[2])]
        want += 1 + sum(a != b for a, b in zip(own, own[1:]))
    assert len(whole) == want


def test_closed_months_never_change(spark):
    frame = lambda some: spark.createDataFrame(some, "order_id long, order_date date, order_status string, total_amount int, landing_date date").withColumn(
        "total_amount", F.col("total_amount").cast("decimal(10,2)"))
    january = [(1, day(3), "completed", 10, day(3)), (2, day(30), "completed", 5, day(33)), (3, day(9), "pending", 7, day(9))]
    later = [(1, day(3), "returned", 10, day(35)), (3, day(9), "completed", 7, day(40)), (4, day(45), "completed", 1, day(70))]
    ledger = f"{tempfile.mkdtemp(prefix='ledger-')}/closed"
    first = [tuple(map(float, r[1:])) for r in close_months(frame(january), ledger).collect()]
    assert first == [(1, 10, 2, 15, 5)]
    got = {r.order_month: tuple(map(float, r[1:])) for r in close_months(frame(january + later), ledger).collect()}
    assert got == {"2024-01": (1, 10, 2, 12, 2), "2024-02": (0, 0, 1, 1, 1)}
    # January comes back with other figures, but the table keeps those it was closed with.
    changed = [(1, day(3), "completed", 99, day(3))]
    assert [float(r.closed_revenue) for r in close_months(frame(changed), ledger).orderBy("order_month").collect()] == [10, 0]
    before = spark.read.parquet(ledger).count()
    with pytest.raises(ValueError, match="2024-01"):
        close_months(frame(january + later), ledger, strict=True)
    assert spark.read.parquet(ledger).count() == before


def test_links_chain_however_long(spark):
    # Each person shares an email with the next, and every tenth also a name; blanks link nothing.
    rows = [(k, f"M{(k + 1) // 2}@x " if k % 2 else f"m{k // 2}@X", None if k % 4 else f" Ann Lee{k // 100} ", "UK") for k in range(2, 60)]
    rows += [(100, None, "", "UK"), (101, " ", "", "UK"), (102, None, "Bo", None), (103, None, "Bo", None)]
    got = dict(person_ids(spark.createDataFrame(rows, "customer_id long, email string, customer_name string, country string")).collect())
    root = {r[0]: r[0] for r in rows}
    norm = lambda t: " ".join((t or "").lower().split())
    for _ in rows:
        for a in rows:
            for b in rows:
                if norm(a[1]) and norm(a[1]) == norm(b[1]) or norm(a[2]) and norm(a[3]) and (norm(a[2]), norm(a[3])) == (norm(b[2]), norm(b[3])):
                    root[a[0]] = root[b[0]] = min(root[a[0]], root[b[0]])
    assert got == root


def test_person_ids_cover_every_customer(spark, tiny):
    target = tempfile.mkdtemp(prefix="persons-")
    records = people.customer_golden_records(spark, tiny, target=target)
    ids = spark.read.parquet(f"{target}/person_ids")
    feed = spark.read.parquet(f"{tiny}/customer_feed.parquet")
    assert ids.count() == ids.select("customer_id").distinct().count() == feed.select("customer_id").distinct().count()
    assert records.agg(F.sum("customer_count")).first()[0] == ids.count()
