"""CSV quarantine against Python's csv module, tree walks, timestamps and quality grading."""

from __future__ import annotations

import csv
import datetime as dt
import re

from pyspark.sql import functions as F

from conftest import data_root
from strata.functions.dates import parse_timestamp
from strata.operators.hierarchy import walk_tree
from strata.plans import checks as C
from strata.sources.feeds import read_feed


def python_good(line: str) -> bool:
    fields = next(csv.reader([line]))
    if len(fields) != 7:
        return False

    def is_int(s):
        t = s[1:] if s[:1] in "+-" else s
        return t.isdigit() and -2**31 <= int(s) < 2**31

    if not re.fullmatch(r"[+-]?\d+", fields[0]):
        return False
    for v in fields[4:6]:
        if v and not is_int(v):
            return False
    if fields[6]:
        try:
            dt.datetime.strptime(fields[6], "%Y-%m-%d")
        except ValueError:
            return False
        if len(fields[6]) != 10:
            return False
    return True


def test_csv_split_matches_python_csv(spark):
    for sub in ("sf0.01", "odd"):
        lines = read_feed(spark, f"{data_root()}/{sub}", "employee_csv_lines")
        parsed = {(r["source_file"], r["line_no"]): r["is_good"] for r in C.typed_csv(lines).collect()}
        rows = lines.collect()
        data = [r for r in rows if r["line_no"] > 1 and r["line"] != ""]
        want = {(r["source_file"], r["line_no"]): python_good(r["line"]) for r in data}
        assert parsed == want
        headers = sum(1 for r in rows if r["line_no"] == 1)
        empty = sum(1 for r in rows if r["line_no"] > 1 and r["line"] == "")
        assert sum(parsed.values()) + sum(not v for v in parsed.values()) + headers + empty == len(rows)


def test_tree_walk_skips_cycles_and_orphans(spark):
    nodes = spark.createDataFrame(
        [(1, "root", None), (2, "a", 1), (3, "b", 2), (900, "x", 901), (901, "y", 900), (902, "z", 77)],
        "id bigint, name string, parent bigint")
    got = {r["id"]: (r["depth"], r["root_id"], r["path"]) for r in walk_tree(nodes, "id", "parent", "name").collect()}
    assert got == {1: (1, 1, "root"), 2: (2, 1, "root > a"), 3: (3, 1, "root > a > b")}


def test_timestamp_formats_need_the_whole_text(spark):
    df = spark.createDataFrame([("2024-02-29 10:00:00",), ("2024/02/29 10:00",), ("29-02-2024",),
                                ("31-02-2024",), ("2024-02-29 10:00:00 junk",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got[:3] == [dt.datetime(2024, 2, 29, 10), dt.datetime(2024, 2, 29, 10), dt.datetime(2024, 2, 29)]
    assert got[3:] == [None, None, None]


def test_quality_grade_of_dirty_orders(spark):
    # Made-up raw order rows for the test.
    d = dt.date(2025, 2, 1)
    rows = [(1, 1, d, "completed", "web", 10, d, "f"), (2, 1, d, "shipped", "web", 10, d, "f"),
            (3, None, d, "completed", "web", 10, d, "f"), (4, 1, dt.date(2023, 1, 1), "pending", "web", 10, d, "f")]
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date date, order_status string, "
                                     "channel string, total_amount int, landing_date date, source_file string")
    df = df.withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)"))
    r = C.quality_grade(C.order_row_flags(df)).first()
    assert (r["total_rows"], r["passing_rows"], float(r["score"]), r["grade"]) == (4, 1, 25.0, "F")


def test_profiles_of_an_empty_table(spark):
    df = spark.createDataFrame([], "a bigint, b string")
    prof = {r["column_name"]: r for r in C.column_profile(df).collect()}
    assert prof["a"]["null_count"] == 0 and prof["a"]["completeness"] is None and prof["a"]["min_value"] is None
    comp = {r["column_name"]: r for r in C.completeness(df).collect()}
    assert comp["b"]["completeness"] is None and comp["b"]["passed"] is False
