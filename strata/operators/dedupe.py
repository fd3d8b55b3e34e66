"""Key-based de-duplication.

Every operator here is a hash aggregation on the key, so Spark combines rows
map-side before the shuffle: a key with millions of copies collapses to one
row per input partition before it travels, and no window has to sort a hot
key's rows inside one task. Keys known to have few copies can skip that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def first_per_key(df: DataFrame, keys, order_by: Sequence[str], latest: bool = False, few_copies: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or, with ``latest``, largest) ``order_by``.

    Ties on ``order_by`` are broken on the remaining columns, so the survivor
    never depends on physical row order. NULL keys form one group.

    With ``few_copies`` rows are combined only after the shuffle. Where nearly every row has a key of its own,
    combining before it saves nothing, and each scan task would sort all its rows in memory for it.
    """
    keys = _as_list(keys)
    if few_copies:
        df = df.repartition(*keys)
    order_by = _as_list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_row")
    pick = F.max if latest else F.min
    out = df.groupBy(*keys).agg(pick(packed).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order_by + rest]).select(*df.columns)


def keep_unique_keys(df: DataFrame, keys) -> DataFrame:
    """Rows whose key occurs exactly once; every row of a repeated key is dropped."""
    keys = _as_list(keys)
    rest = [c for c in df.columns if c not in keys]
    out = (df.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*rest)).alias("_row"))
           .where(F.col("_n") == 1))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def key_counts(df: DataFrame, keys) -> DataFrame:
    """Rows per key, for joining back as a duplicate flag."""
    keys = _as_list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("key_rows"))


def flag_duplicates(df: DataFrame, keys) -> DataFrame:
    """Add ``is_duplicate``: the row's key occurs more than once (NULL keys compare equal)."""
    keys = _as_list(keys)
    counts = key_counts(df, keys)
    cond = [df[k].eqNullSafe(counts[k]) for k in keys]
    joined = df.join(counts, cond, "left")
    return joined.select(*[df[c] for c in df.columns], (F.col("key_rows") > 1).alias("is_duplicate"))


def dedupe(df: DataFrame, keys=None, order_by: Sequence[str] | None = None, keep: str = "first") -> DataFrame:
    """Remove repeats of ``keys`` (all columns when None), keeping first, last or none.

    ``order_by`` decides which row is first; it is required for first and last
    unless the key is the whole row.
    """
    keys = _as_list(keys) if keys else list(df.columns)
    if keep == "none":
        return keep_unique_keys(df, keys)
    if set(keys) == set(df.columns):
        return df.dropDuplicates(keys)
    if not order_by:
        raise ValueError("order_by is required to choose the first or last row of a key")
    return first_per_key(df, keys, order_by, latest=(keep == "last"))
