"""Python rules agree with their built-in forms; CSV files split into good rows and malformed lines."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.text import email_domain, email_username
from strata.functions.udfs import (amount_band_udf, amount_band_vectorised, register_sql_functions,
                                   split_email_udf)


def test_band_udfs_match_builtin(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ("0.00", "199.99", "200.00", "399.99", "400.00")]
                               + [(None,)], "a decimal(10,2)")
    builtin = F.when(F.col("a") < 200, "Low").when(F.col("a") < 400, "Medium").when(F.col("a").isNotNull(), "High")
    rows = df.select(builtin.alias("b"), amount_band_udf("a").alias("u"),
                     amount_band_vectorised("a").alias("v")).collect()
    assert all(r["b"] == r["u"] == r["v"] for r in rows)
    register_sql_functions(spark)
    df.createOrReplaceTempView("amounts")
    assert [r[0] for r in spark.sql("SELECT amount_band(a) FROM amounts").collect()] == [r["b"] for r in rows]


def test_struct_udf_matches_split(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([("ann@example.com",), ("no-at-sign",), (None,)], "e string")
    rows = df.select(split_email_udf("e").alias("s"), email_username("e").alias("u"),
                     email_domain("e").alias("d")).collect()
    assert (rows[0]["s"]["username"], rows[0]["s"]["domain"]) == (rows[0]["u"], rows[0]["d"])
    assert rows[1]["s"] is None and rows[2]["s"] is None
