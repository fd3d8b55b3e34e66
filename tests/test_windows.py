"""Sliced window operators agree with plain windows on a frame with one huge group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.windows import (SlicedOrder, fill_backward, fill_forward, group_row_number, ntile_of,
                                      previous_value, top_k_per_group)


def frame(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = 1 if i % 3 else rnd.randint(2, 30)  # key 1 holds two thirds of the rows
        value = None if rnd.random() < 0.2 else rnd.randint(-5, 50)
        rows.append((key, rnd.randint(0, 40), i, value))
    return spark.createDataFrame(rows, "k bigint, d int, id int, v int")


def test_running_sums_match_plain_window(spark):
    df = frame(spark)
    got = SlicedOrder(df, ["k"], ["d", "id"], slices=7).running_sums({"rs": "v", "n": F.lit(1)})
    w = Window.partitionBy("k").orderBy("d", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("v").over(w).alias("rs"), F.count(F.lit(1)).over(w).alias("n"))
    assert sorted(got.select("id", "rs", "n").collect()) == sorted(want.collect())


def test_row_number_and_tiles_match(spark):
    df = frame(spark)
    got = group_row_number(df, None, [F.col("v").desc_nulls_last(), F.col("id")], "pos", "size", slices=5)
    got = got.withColumn("tile", ntile_of(F.col("pos"), F.col("size"), 5))
    w = Window.orderBy(F.col("v").desc_nulls_last(), F.col("id"))
    want = df.select("id", F.row_number().over(w).alias("pos"), F.ntile(5).over(w).alias("tile"))
    assert sorted(got.select("id", "pos", "tile").collect()) == sorted(want.collect())


def test_previous_and_fills_match(spark):
    df = frame(spark)
    w = Window.partitionBy("k").orderBy("d", "id")
    prev = previous_value(df, ["k"], ["d", "id"], "v", "p", slices=6)
    want = df.select("id", F.lag("v").over(w).alias("p"))
    assert sorted(prev.select("id", "p").collect()) == sorted(want.collect())
    fwd = fill_forward(df, ["k"], ["d", "id"], "v", "f", slices=6)
    want_f = df.select("id", F.coalesce("v", F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
                       .alias("f"))
    assert sorted(fwd.select("id", "f").collect()) == sorted(want_f.collect())
    bwd = fill_backward(df, ["k"], ["d", "id"], "v", "b", slices=6)
    want_b = df.select("id", F.coalesce("v", F.first("v", True).over(w.rowsBetween(1, Window.unboundedFollowing)))
                       .alias("b"))
    assert sorted(bwd.select("id", "b").collect()) == sorted(want_b.collect())


def test_salted_top_k_keeps_ties(spark):
    df = frame(spark).where(F.col("v").isNotNull())
    got = top_k_per_group(df, ["k"], [F.col("v").desc()], 3, out="r", with_ties=True, salt_buckets=4)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("k").orderBy(F.col("v").desc()))).where("r <= 3")
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_salted_join_equals_plain_join(spark):
    from strata.operators.joins import join_dimension, salted_join
    fact = frame(spark)
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 25)], "k bigint, name string")
    want = sorted(fact.join(dim, "k").collect())
    assert sorted(salted_join(fact, dim, "k", buckets=5).select(*fact.columns, "name").collect()) == want
    # A dimension over the row bound takes the salted path instead of a broadcast.
    got = join_dimension(fact, dim, "k", max_broadcast_rows=3, salt_buckets=4)
    assert sorted(got.select(*fact.columns, "name").collect()) == want


def test_hot_group_is_cut_into_several_slices(spark):
    df = frame(spark)
    sliced = SlicedOrder(df, ["k"], ["d", "id"], slices=8)
    slices_of_hot_key = sliced.df.where("k = 1").select("_slice").distinct().count()
    assert slices_of_hot_key >= 4
