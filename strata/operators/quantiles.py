"""Exact quantiles with linear interpolation, computed without sorting a group in one task.

A group's values are reduced to a histogram (value, count); a running count
over the histogram gives each distinct value its last position. The value at
a 1-based position k is then the smallest value whose running count reaches
k, which one aggregation finds for every requested position at once.

Interpolation follows the usual definition: for probability p over n sorted
values, h = p * (n - 1) counted from 0, and the result is
v[floor(h)] + (h - floor(h)) * (v[floor(h) + 1] - v[floor(h)]). All arithmetic
stays in decimals, so a quartile of money amounts is exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.windows import SlicedOrder


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], keys=None) -> DataFrame:
    """One row per group with one column per entry of ``probs`` (name -> probability).

    NULL values are ignored, and a group with no other values has no row. NULL keys form one group.
    The result keeps the value's decimal type widened for the interpolation.
    """
    keys = [keys] if isinstance(keys, str) else list(keys or [])
    present = df.where(F.col(value).isNotNull())
    hist = present.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    order = SlicedOrder(hist, keys, [F.col(value).asc()])
    cum = order.running_sums({"_cum": "_n"})
    # Sizes come from the checkpointed histogram, so the input is not built again.
    sizes = order.df.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(F.sum("_n").alias("_size"))
    if keys:
        same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
        ranked = cum.join(sizes, same).drop(*[f"_of_{k}" for k in keys])
    else:
        ranked = cum.withColumn("_size", sizes.select("_size").scalar())
    aggs, outs = [], []
    for name, p in probs.items():
        prob = F.lit(Decimal(str(p)))
        h = prob * (F.col("_size") - 1)
        lo = F.floor(h) + 1
        hi = F.ceil(h) + 1
        aggs += [F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias(f"_lo_{name}"),
                 F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias(f"_hi_{name}"),
                 F.first(h - F.floor(h)).alias(f"_frac_{name}")]
        outs.append((F.col(f"_lo_{name}") + F.col(f"_frac_{name}") * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")))
                    .alias(name))
    per = ranked.groupBy(*keys).agg(*aggs)
    return per.select(*keys, *outs)


def iqr_fences(df: DataFrame, value: str, k: float = 1.5, keys=None) -> DataFrame:
    """Exact Q1, Q3 and the fences Q1 - k*IQR and Q3 + k*IQR per group."""
    q = exact_quantiles(df, value, {"q1": 0.25, "q3": 0.75}, keys)
    factor = F.lit(Decimal(str(k)))
    iqr = F.col("q3") - F.col("q1")
    return q.select(*(keys or []), "q1", "q3", (F.col("q1") - factor * iqr).alias("lower"),
                    (F.col("q3") + factor * iqr).alias("upper"))
