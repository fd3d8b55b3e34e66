"""Join helpers: checked broadcasts, hot-key salting, dictionary lookups and even spreading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only after counting that it holds at most ``max_rows`` rows.

    Returns the (possibly hinted) frame and whether it was hinted. The count
    reads the dimension once; callers use this for dimensions such as the
    product catalogue whose size is fixed but must still be checked.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def salted_join(left: DataFrame, right: DataFrame, key: str, buckets: int = 16, how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` with every key split into ``buckets`` sub-keys.

    Each left row gets a salt from a hash of the whole row; each right row is
    repeated once per salt. A hot key's left rows are then spread over
    ``buckets`` tasks instead of one. The right side grows ``buckets`` times,
    so this is for a right side of moderate size with a skewed left side.
    """
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(*left.columns), F.lit(buckets)))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   max_broadcast_rows: int = 1_000_000, salt_buckets: int = 16) -> DataFrame:
    """Join a fact table to a dimension whose key may be hot on the fact side.

    A dimension proven small is broadcast, so each task joins its own share
    of the fact rows and no key concentrates on one task. A larger dimension
    falls back to a salted shuffle join.
    """
    hinted, small = broadcast_if_small(dim, max_broadcast_rows)
    if small:
        return fact.join(hinted, key, how)
    return salted_join(fact, dim, key, salt_buckets, how)


def lookup(spark: SparkSession, df: DataFrame, column: str, mapping: dict, out: str,
           default: str | None = None) -> DataFrame:
    """Map ``column`` through a small literal dictionary, ``default`` where it has no entry."""
    table = spark.createDataFrame(list(mapping.items()), f"`{column}` string, `{out}` string")
    joined = df.join(F.broadcast(table), column, "left")
    if default is not None:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.lit(default)))
    return joined


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Rows hashed on ``columns`` into as many partitions as the session shuffles to, however small they are.

    Adaptive execution merges the partitions of other shuffles until each holds its target of compressed bytes. Tasks that
    sort and sum many rows then need much memory. A stage that reads these rows keeps all its partitions.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), *columns)
