"""Column cleaning: fills, statistics, text tidying and outlier rules.

Statistics (mean, median, mode, fences) are computed by Spark aggregations
and applied as scalar subqueries, so a fill never collects a column.
The mode is found by counting values and keeping the most frequent one (ties
to the smallest), a two-step aggregation that works whatever the number of
distinct values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import standardize
from strata.operators.quantiles import exact_quantiles, iqr_fences


def fill_constants(df: DataFrame, values: dict) -> DataFrame:
    """Per-column constant fill; columns the frame lacks are skipped."""
    return df.fillna({c: v for c, v in values.items() if c in df.columns})


def mean_of(df: DataFrame, column: str) -> Column:
    return df.agg(F.avg(F.col(column).cast("double"))).scalar()


def median_of(df: DataFrame, column: str) -> Column:
    """Exact median of non-NULL values (mean of the two middle values for an even count)."""
    return exact_quantiles(df.select(F.col(column).cast("decimal(38,6)").alias(column)), column,
                           {"median": 0.5}).select("median").scalar()


def mode_of(df: DataFrame, column: str) -> Column:
    """Most frequent non-NULL value, ties to the smallest."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(column).alias("_v"))).alias("_m"))
    return best.select("_m._v").scalar()


def fill_with(df: DataFrame, column: str, value: Column, cast: str | None = None) -> DataFrame:
    v = value.cast(cast) if cast else value
    return df.withColumn(column, F.coalesce(F.col(column), v))


def standardize_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lower-case, strip and collapse inner white space of each listed column."""
    return df.withColumns({c: standardize(c) for c in columns})


def quick_clean(df: DataFrame, numeric: Iterable[str], text: Iterable[str], tidy: Iterable[str]) -> DataFrame:
    """Drop whole-row repeats, fill numbers with medians (truncated) and text with modes, tidy text.

    Statistics are taken over the de-duplicated rows, before any fill.
    """
    distinct = df.dropDuplicates()
    fills = {}
    for c in numeric:
        fills[c] = F.coalesce(F.col(c), median_of(distinct, c).cast(df.schema[c].dataType))
    for c in text:
        fills[c] = F.coalesce(F.col(c), mode_of(distinct, c))
    filled = distinct.withColumns(fills)
    return standardize_text(filled, tidy)


def clamp(c, low, high) -> Column:
    """Limit to [low, high], leaving NULL as NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < low, F.lit(low)).when(col > high, F.lit(high)).otherwise(col)


def remove_outliers_iqr(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Rows with Q1 - k*IQR <= value <= Q3 + k*IQR (exact quartiles); NULL values drop out."""
    fences = iqr_fences(df, column, k)
    lower, upper = fences.select("lower").scalar(), fences.select("upper").scalar()
    return df.where((F.col(column) >= lower) & (F.col(column) <= upper))


def remove_outliers_zscore(df: DataFrame, column: str, threshold: float = 1.5) -> DataFrame:
    """Rows with |value - mean| / stddev < threshold (sample stddev); none when stddev is 0 or undefined."""
    stats = df.agg(F.avg(F.col(column).cast("double")).alias("m"),
                   F.stddev_samp(F.col(column).cast("double")).alias("s"))
    m, s = stats.select("m").scalar(), stats.select("s").scalar()
    z = F.try_divide(F.col(column).cast("double") - m, F.when(s > 0, s))
    return df.where(F.abs(z) < threshold)


def flag_and_cap(df: DataFrame, column: str, k: float = 1.5, scale: int = 2) -> DataFrame:
    """Add ``is_outlier`` and ``<column>_capped``: outside the exact IQR fences, and limited to them.

    Capped values are rounded half up to ``scale`` places; NULL stays NULL in both.
    """
    fences = iqr_fences(df, column, k)
    lower, upper = fences.select("lower").scalar(), fences.select("upper").scalar()
    col = F.col(column)
    dtype = df.schema[column].dataType
    capped = (F.when(col < lower, F.round(lower, scale).cast(dtype))
              .when(col > upper, F.round(upper, scale).cast(dtype)).otherwise(col))
    return df.withColumns({"is_outlier": (col < lower) | (col > upper), f"{column}_capped": capped})
