"""Exact quantiles against a brute-force interpolation, and the cleaning rules on small rows."""

from __future__ import annotations

from decimal import Decimal


from strata.operators.cleaning import flag_and_cap, mode_of, remove_outliers_iqr, remove_outliers_zscore
from strata.operators.quantiles import exact_quantiles


def brute(values, p):
    v = sorted(values)
    h = Decimal(str(p)) * (len(v) - 1)
    lo = int(h)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


def test_exact_quantiles_interpolate_like_the_definition(spark):
    values = [Decimal(x) / 100 for x in (105, 5, 5, 990, 313, 77, 12, 12, 12, 1001)]
    df = spark.createDataFrame([(v, "a" if i % 2 else "b") for i, v in enumerate(values)] + [(None, "a")],
                               "x decimal(10,2), g string")
    got = {r["g"]: r for r in exact_quantiles(df, "x", {"q1": 0.25, "m": 0.5, "q95": 0.95}, ["g"]).collect()}
    for g in ("a", "b"):
        vals = [v for i, v in enumerate(values) if ("a" if i % 2 else "b") == g]
        for name, p in (("q1", 0.25), ("m", 0.5), ("q95", 0.95)):
            assert got[g][name] == brute(vals, p)


def test_iqr_filter_keeps_fences_and_drops_nulls(spark):
    df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate([1, 2, 3, 4, 100])] + [(9, None)],
                               "id int, x decimal(10,2)")
    kept = {r["id"] for r in remove_outliers_iqr(df, "x").collect()}
    assert kept == {0, 1, 2, 3}


def test_zscore_filter_with_zero_variance_keeps_nothing(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, None)], "id int, s bigint")
    assert remove_outliers_zscore(df, "s").count() == 0


def test_cap_leaves_null_and_rounds_fences(spark):
    df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate(["1.00", "2.00", "3.00", "4.00", "50.00"])]
                               + [(9, None)], "id int, a decimal(12,2)")
    rows = {r["id"]: r for r in flag_and_cap(df, "a").collect()}
    assert rows[9]["a_capped"] is None and rows[9]["is_outlier"] is None
    assert rows[4]["is_outlier"] and rows[4]["a_capped"] == Decimal("7.00")


def test_mode_breaks_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "c string")
    assert df.select(mode_of(df, "c").alias("m")).first()["m"] == "a"


def test_quantiles_keep_the_null_group(spark):
    df = spark.sql("SELECT * FROM VALUES (NULL, 1.0), (NULL, 3.0), ('a', 5.0), ('a', NULL) AS t(k, v)")
    assert {r.k: float(r.m) for r in exact_quantiles(df, "v", {"m": 0.5}, "k").collect()} == {None: 2.0, "a": 5.0}
