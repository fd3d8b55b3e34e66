"""Joins on time: the latest earlier fact of the same key, and the version that is valid at a moment.

Events and facts are laid out in one order by key and time, and each event takes the last fact before
it. Both sides are read once, no event is paired with more than one fact, and a
key with very many events is cut into slices like any other ordered window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.windows import fill_forward


def join_latest(events: DataFrame, facts: DataFrame, key: str, at: str, since: str, values: list[str]) -> DataFrame:
    """Each event with ``values`` of the latest fact of its ``key`` whose ``since`` isn't after the event's ``at``.

    Keeps every event; the values are NULL where no fact is early enough, or where ``key`` or ``at`` is NULL.
    A key may have one fact for each ``since``.
    """
    event = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_side"), F.struct(*events.columns).alias("_event"))
    fact = facts.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_at"), F.lit(0).alias("_side"), F.struct(*values).alias("_fact"))
    laid_out = event.unionByName(fact, allowMissingColumns=True)
    found = fill_forward(laid_out, "_key", ["_at", "_side"], "_fact", "_found").where(F.col("_side") == 1)
    return found.select("_event.*", *[F.col(f"_found.{v}").alias(v) for v in values])


def join_valid(events: DataFrame, versions: DataFrame, key: str, at: str, start: str, end: str, values: list[str]) -> DataFrame:
    """Each event with ``values`` of its key's version that holds at ``at``: from ``start`` up to, but not on, ``end``.

    A NULL ``end`` means that the version still holds. Versions of a key must not overlap; there may be gaps.
    """
    limited = versions.withColumn("_end", F.col(end))
    found = join_latest(events, limited, key, at, start, [*values, "_end"])
    holds = F.col("_end").isNull() | (F.col(at) < F.col("_end"))
    return found.select(*events.columns, *[F.when(holds, F.col(v)).alias(v) for v in values])
