"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges (``a``, ``b``, both long): ``node`` and its component's smallest node, ``root``.

    Every round hangs each node on the smallest neighbour in sight, first for
    its larger and then for its smaller neighbours, until only stars are left.
    The number of rounds grows with the logarithm of the longest chain.
    """
    links = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = cut_lineage(small.select("e.a", "e.b").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def links_by(rows: DataFrame, node: str, *keys: str) -> DataFrame:
    """Edges that join all rows with equal ``keys``, as many as there are rows: each leads to the smallest ``node`` of its group.

    Rows with a NULL in a key are linked to nothing.
    """
    known = rows.dropna(subset=list(keys))
    hubs = known.groupBy(*keys).agg(F.min(node).alias("b"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows")
    return known.join(hubs, list(keys)).select(F.col(node).alias("a"), "b")
