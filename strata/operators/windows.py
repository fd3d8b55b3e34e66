"""Ordered window computations that stay spread out when one group is huge.

``Window.partitionBy(key)`` sends every row of a key to one task. When one
customer, product or segment holds a large share of all rows, that task does
most of the work alone. The operators here avoid it:

1. Rows are range-partitioned on (group keys, order keys) into slices. Range
   bounds come from a sample of the sort key, so a hot group's rows are cut
   into many slices while small groups stay whole.
2. Inside each slice an ordinary window runs over (slice, group).
3. One summary row per (group, slice) - a sum, a count, a last value - is
   carried forward across slices by a window over that small table, where a
   group has at most one row per slice.
4. The carried value is joined back and combined with the local result.

Slice ids come from ``spark_partition_id()`` after a range shuffle, so the
sliced frame is checkpointed to the shared checkpoint folder: if a task is
retried the slices cannot change under the carried summaries.

For orderings over small inputs (a daily mart, a product catalogue) plain
windows are used directly by the plans; these operators are for grain that
grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import cut_lineage

_UNBOUNDED = Window.unboundedPreceding


def _cols(cols) -> list:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def _sort_expr(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _default_slices(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


class SlicedOrder:
    """A frame cut into ordered slices on (keys, order)."""

    def __init__(self, df: DataFrame, keys=None, order: Sequence = (), slices: int | None = None):
        self.keys = [k for k in _cols(keys)]
        self.order = [_sort_expr(o) for o in _cols(order)]
        n = slices or _default_slices(df)
        ranged = df.repartitionByRange(n, *[F.col(k) for k in self.keys], *self.order)
        self.df = cut_lineage(ranged.withColumn("_slice", F.spark_partition_id()))

    def local_window(self) -> Window:
        return Window.partitionBy("_slice", *self.keys).orderBy(*self.order)

    def _across(self) -> Window:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _join_back(self, local: DataFrame, carry: DataFrame) -> DataFrame:
        on = [local[k].eqNullSafe(carry[k]) for k in self.keys] + [local["_slice"] == carry["_slice"]]
        return local.join(carry, on, "left").select(local["*"], *[c for c in carry.columns
                                                                   if c not in self.keys and c != "_slice"])

    def running_sum(self, value: str, out: str) -> DataFrame:
        """Sum of ``value`` over this and all earlier rows of the group (row frame)."""
        w = self.local_window().rowsBetween(_UNBOUNDED, Window.currentRow)
        local = self.df.withColumn("_local", F.sum(value).over(w))
        summary = self.df.groupBy(*self.keys, "_slice").agg(F.sum(value).alias("_part"))
        carry = (summary
                 .withColumn("_carry", F.sum("_part").over(self._across().rowsBetween(_UNBOUNDED, -1)))
                 .select(*self.keys, "_slice", "_carry"))
        joined = self._join_back(local, carry)
        dtype = joined.schema["_local"].dataType
        zero = F.lit(0).cast(dtype)
        total = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_local"), zero) + F.coalesce(F.col("_carry"), zero))
        return joined.withColumn(out, total.cast(dtype)).drop("_local", "_carry", "_slice")

    def running_sums(self, values: dict) -> DataFrame:
        """Several running sums (row frame) in one pass; ``values`` maps output name to column."""
        w = self.local_window().rowsBetween(_UNBOUNDED, Window.currentRow)
        base = self.df.select("*", *[(F.col(v) if isinstance(v, str) else v).alias(f"_v_{name}")
                                     for name, v in values.items()])
        local = base.select("*", *[F.sum(f"_v_{name}").over(w).alias(f"_l_{name}") for name in values])
        summary = base.groupBy(*self.keys, "_slice").agg(*[F.sum(f"_v_{n}").alias(f"_p_{n}") for n in values])
        before = self._across().rowsBetween(_UNBOUNDED, -1)
        carry = summary.select(*self.keys, "_slice",
                               *[F.sum(f"_p_{n}").over(before).alias(f"_c_{n}") for n in values])
        joined = self._join_back(local, carry)
        outs = []
        for n in values:
            local, carried = F.col(f"_l_{n}"), F.col(f"_c_{n}")
            zero = F.lit(0).cast(joined.schema[f"_l_{n}"].dataType)
            # NULL only when every value so far is NULL, as SQL SUM over a window.
            total = F.when(local.isNull() & carried.isNull(), F.lit(None)).otherwise(
                F.coalesce(local, zero) + F.coalesce(carried, zero))
            outs.append(total.cast(joined.schema[f"_l_{n}"].dataType).alias(n))
        keep = [c for c in self.df.columns if c != "_slice"]
        return joined.select(*keep, *outs)

    def row_number(self, out: str = "row_number", with_group_size: str | None = None,
                   number_type: str = "int") -> DataFrame:
        """1-based position of each row in its group; optionally the group's row count.

        Groups of over two billion rows need ``bigint`` as ``number_type``.
        """
        local = self.df.withColumn("_local", F.row_number().over(self.local_window()))
        summary = self.df.groupBy(*self.keys, "_slice").agg(F.count(F.lit(1)).alias("_part"))
        across = self._across()
        carry = summary.withColumn("_carry", F.coalesce(
            F.sum("_part").over(across.rowsBetween(_UNBOUNDED, -1)), F.lit(0)))
        if with_group_size:
            carry = carry.withColumn("_size", F.sum("_part").over(Window.partitionBy(*self.keys)))
        carry = carry.drop("_part")
        joined = self._join_back(local, carry)
        out_df = joined.withColumn(out, (F.col("_local") + F.col("_carry")).cast(number_type))
        if with_group_size:
            out_df = out_df.withColumnRenamed("_size", with_group_size)
        return out_df.drop("_local", "_carry", "_slice")

    def _slice_ends(self, local: DataFrame, value: str, ignore_nulls: bool) -> DataFrame:
        """Per (group, slice): the last value of the slice in window order."""
        whole = self.local_window().rowsBetween(_UNBOUNDED, Window.unboundedFollowing)
        ends = local.withColumn("_end", F.last(value, ignorenulls=ignore_nulls).over(whole))
        return ends.groupBy(*self.keys, "_slice").agg(F.max("_end").alias("_last"))

    def previous(self, value: str, out: str) -> DataFrame:
        """The value of the preceding row of the group (NULL on the group's first row)."""
        w = self.local_window()
        local = (self.df.withColumn("_local", F.lag(value).over(w))
                 .withColumn("_first", F.row_number().over(w) == 1))
        summary = self._slice_ends(self.df, value, ignore_nulls=False)
        carry = summary.withColumn("_carry", F.lag("_last").over(self._across())) \
            .select(*self.keys, "_slice", "_carry")
        joined = self._join_back(local, carry)
        picked = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_local"))
        return joined.withColumn(out, picked).drop("_local", "_first", "_carry", "_slice")

    def fill_forward(self, value: str, out: str) -> DataFrame:
        """``value`` where present, else the last non-NULL value before it in the group."""
        before = self.local_window().rowsBetween(_UNBOUNDED, -1)
        local = self.df.withColumn(
            "_local", F.coalesce(F.col(value), F.last(value, ignorenulls=True).over(before)))
        # A slice whose values are all NULL still gets a summary row (NULL), and
        # the carry skips it to the nearest earlier slice holding a value.
        summary = self._slice_ends(self.df, value, ignore_nulls=True)
        carry = (summary
                 .withColumn("_carry", F.last("_last", ignorenulls=True).over(
                     self._across().rowsBetween(_UNBOUNDED, -1)))
                 .select(*self.keys, "_slice", "_carry"))
        joined = self._join_back(local, carry)
        return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_carry"))) \
            .drop("_local", "_carry", "_slice")


def running_sum(df: DataFrame, keys, order: Sequence, value: str, out: str, slices: int | None = None) -> DataFrame:
    return SlicedOrder(df, keys, order, slices).running_sum(value, out)


def group_row_number(df: DataFrame, keys, order: Sequence, out: str = "row_number",
                     with_group_size: str | None = None, slices: int | None = None) -> DataFrame:
    return SlicedOrder(df, keys, order, slices).row_number(out, with_group_size)


def previous_value(df: DataFrame, keys, order: Sequence, value: str, out: str,
                   slices: int | None = None) -> DataFrame:
    return SlicedOrder(df, keys, order, slices).previous(value, out)


def fill_forward(df: DataFrame, keys, order: Sequence, value: str, out: str, slices: int | None = None) -> DataFrame:
    return SlicedOrder(df, keys, order, slices).fill_forward(value, out)


def fill_backward(df: DataFrame, keys, order: Sequence, value: str, out: str,
                  slices: int | None = None) -> DataFrame:
    """``value`` where present, else the next non-NULL value after it in the group."""
    flipped = [_flip(o) for o in order]
    return SlicedOrder(df, keys, flipped, slices).fill_forward(value, out)


def _flip(c) -> Column:
    """Reverse an ascending sort column (names and plain columns only)."""
    if isinstance(c, str):
        return F.col(c).desc()
    raise ValueError("fill_backward takes column names as its order")


def ntile_of(position: Column, size: Column, tiles: int) -> Column:
    """Tile 1..tiles of a 1-based position in a group of ``size`` rows.

    Tiles differ in size by at most one and earlier tiles take the extra
    rows, as SQL ``NTILE`` does.
    """
    q = F.floor(size / tiles).cast("bigint")
    rem = (size % tiles).cast("bigint")
    big = rem * (q + 1)
    first = F.floor((position - 1) / (q + 1)) + 1
    later = F.floor((position - 1 - big) / F.greatest(q, F.lit(1))) + rem + 1
    return F.when(position <= big, first).otherwise(later).cast("int")


def top_k_per_group(df: DataFrame, keys, order: Sequence, k: int, out: str = "position",
                    with_ties: bool = False, salt_buckets: int = 64) -> DataFrame:
    """Best ``k`` rows of every group, numbered 1..k (or ranked, ties kept, with ``with_ties``).

    Rows are first cut into ``salt_buckets`` sub-groups by a hash of the whole
    row, and each sub-group keeps its own best k; the global best k of a
    group is always among those, so the final window sees at most
    ``k * salt_buckets`` rows per group however large the group is.
    """
    keys = _cols(keys)
    order = [_sort_expr(o) for o in order]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets)))
    rank_fn = F.rank if with_ties else F.row_number
    inner = Window.partitionBy(*keys, "_salt").orderBy(*order)
    reduced = salted.withColumn("_r", rank_fn().over(inner)).where(F.col("_r") <= k).drop("_r", "_salt")
    outer = Window.partitionBy(*keys).orderBy(*order)
    return reduced.withColumn(out, rank_fn().over(outer).cast("int")).where(F.col(out) <= k)
