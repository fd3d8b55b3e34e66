"""User-defined functions for rules that teams write in Python.

These are the slow path and no job depends on them: each one has a built-in
column form elsewhere in ``strata.functions`` that stays inside generated
code. They exist so a rule written in Python can be applied, registered for
SQL, or vectorised with Arrow, and so tests can hold the Python and the
built-in forms to the same answers.

Row-at-a-time UDFs serialise every row to a Python worker; the pandas UDFs
move Arrow batches and are much faster. Prefer the pandas forms whenever a
UDF is unavoidable.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Amount band limits: below 200 Low, below 400 Medium, otherwise High.
BAND_LIMITS = (200, 400)


def band_of(amount):
    """Low, Medium or High for an amount; None for None."""
    if amount is None:
        return None
    low, medium = BAND_LIMITS
    return "Low" if amount < low else "Medium" if amount < medium else "High"


# Discount on completed orders by country; any other country gets the default.
DISCOUNT_BY_COUNTRY = {"USA": Decimal("0.15"), "UK": Decimal("0.10")}
DEFAULT_DISCOUNT = Decimal("0.05")


def discount_of(status, country):
    """Discount rate of an order from its status and country."""
    if status != "completed":
        return Decimal("0.00")
    return DISCOUNT_BY_COUNTRY.get(country, DEFAULT_DISCOUNT)


def split_email(email):
    if email is None or "@" not in email:
        return None
    user, domain = email.split("@", 1)
    return user, domain


amount_band_udf = F.udf(band_of, T.StringType())
discount_udf = F.udf(discount_of, T.DecimalType(3, 2))
split_email_udf = F.udf(split_email, T.StructType([T.StructField("username", T.StringType()),
                                                   T.StructField("domain", T.StringType())]))


@F.pandas_udf(T.StringType())
def amount_band_vectorised(amount: pd.Series) -> pd.Series:
    """Arrow-batched amount bands; NULL amounts stay NULL."""
    low, medium = BAND_LIMITS
    values = amount.astype("float64")
    out = pd.Series(["High"] * len(values), index=values.index, dtype="object")
    out[values < medium] = "Medium"
    out[values < low] = "Low"
    out[values.isna()] = None
    return out


def register_sql_functions(spark: SparkSession) -> None:
    """Make the Python rules callable from SQL as ``amount_band`` and ``order_discount``."""
    spark.udf.register("amount_band", band_of, T.StringType())
    spark.udf.register("order_discount", discount_of, T.DecimalType(3, 2))


def map_column(df, column: str, func, return_type, new_column: str | None = None):
    """Apply a Python function to one column, in place or into ``new_column``."""
    return df.withColumn(new_column or column, F.udf(func, return_type)(F.col(column)))
