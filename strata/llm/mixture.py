"""Choose how often each document goes into a training mix, so that sources reach given sizes.

Documents may belong to several sources. They are first summed up by membership pattern.
A minimum-cost flow on that small graph then routes their words to the sources' quotas:
a pattern's words cost nothing the first time and more with each repetition. Last, a
seeded order of the documents tells which ones fill a pattern's last, partial round.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the draw by which documents are first counted, before one bin of them is sorted.
BIN_BITS = 16


def word_count(text: str | Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: dict[str | None, int], weights: dict[str | None, int], total: Fraction, most: int) -> dict[str | None, Fraction]:
    """Share a total by weight, none above ``most`` times its size; what is cut off goes to the others by weight."""
    targets, open_ = {}, {s for s in sizes if sizes[s] > 0}
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if total * weights[s] >= most * sizes[s] * weight}
        for s in full or open_:
            targets[s] = Fraction(most * sizes[s]) if full else total * weights[s] / weight
        total -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return {s: targets.get(s, Fraction(0)) for s in sizes}


def cheapest_flow(supply: dict[str, int], members: dict[str, list], quotas: dict, rounds: int) -> dict[str, int]:
    """Words to take of each pattern so that the quotas fill up at the least cost of repetition.

    ``supply`` has each pattern's words and ``members`` its sources. Taking them the k-th time
    costs k - 1 a word. The cheapest path with room left is filled again and again.
    """
    room: dict[tuple, int] = {}
    cost: dict[tuple, int] = {}
    ways: dict = {}

    def arc(a, b, most, price):
        for x, y, r, c in ((a, b, most, price), (b, a, 0, -price)):
            if (x, y) not in room:
                ways.setdefault(x, []).append(y)
                room[x, y] = 0
            room[x, y] += r
            cost[x, y] = c

    for p, words in supply.items():
        for k in range(rounds):
            arc("from", ("round", p, k), words, k)
            arc(("round", p, k), ("pattern", p), words, 0)
        for s in members[p]:
            arc(("pattern", p), ("source", s), rounds * words, 0)
    for s, quota in quotas.items():
        arc(("source", s), "to", quota, 0)

    while True:
        price, before, queue, queued = {"from": 0}, {}, deque(["from"]), {"from"}
        while queue:
            a = queue.popleft()
            queued.discard(a)
            for b in ways.get(a, ()):
                if room[a, b] > 0 and price[a] + cost[a, b] < price.get(b, float("inf")):
                    price[b], before[b] = price[a] + cost[a, b], a
                    if b not in queued:
                        queue.append(b)
                        queued.add(b)
        if "to" not in before:
            break
        path, at = [], "to"
        while at != "from":
            path.append((before[at], at))
            at = before[at]
        most = min(room[e] for e in path)
        for a, b in path:
            room[a, b] -= most
            room[b, a] += most
    return {p: sum(room[("pattern", p), ("round", p, k)] for k in range(rounds)) for p in supply}


def mix_sources(docs: DataFrame, sources: Column, size: Column, quotas: Callable[[dict], dict],
                rounds: int = 2, seed: int = 17) -> DataFrame:
    """Add to each document its ``size`` and ``taken``: how many of its words the mix takes, repetitions counted.

    ``sources`` is an array of the sources a document belongs to (null is one, too), ``quotas``
    maps the sources' sizes to the words wanted from each, and no document
    is taken more than ``rounds`` times. In each pattern one document at most is
    taken in part. The same documents, quotas and seed give the same mix, however they are stored.
    Documents without words or sources add nothing. Rows that repeat all columns share a
    fate. Sources and patterns must be few enough for the driver; documents never go there.
    """
    pattern = F.to_json(F.array_sort(F.array_distinct(sources)), {"ignoreNullFields": "false"})
    draw = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.withColumns({"size": size, "_pattern": pattern, "_draw": draw})
    found = cut_lineage(rows.select("size", F.col("_pattern").alias("pattern"), F.col("_draw").alias("draw"))
                        .withColumn("bin", F.shiftright("draw", 64 - BIN_BITS)))

    supply = {p: int(n) for p, n in found.where("pattern is not null").groupBy("pattern").agg(F.sum("size")).collect()}
    members = {p: json.loads(p) for p in supply}
    sizes: dict = {}
    for p, words in supply.items():
        for s in members[p]:
            sizes[s] = sizes.get(s, 0) + words
    wanted = {s: int(q) for s, q in quotas(sizes).items()}
    flow = cheapest_flow(supply, members, wanted, rounds)
    whole = {p: flow[p] // supply[p] if supply[p] else 0 for p in supply}
    part = {p: flow[p] - whole[p] * supply[p] for p in supply}

    rest = _lookup(part, "long")
    by_bin = found.groupBy("pattern", "bin").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("pattern").orderBy("bin")
    edge = by_bin.withColumn("before", F.sum("words").over(upto) - F.col("words")).where(
        (F.col("before") < rest(F.col("pattern"))) & (F.col("before") + F.col("words") >= rest(F.col("pattern"))))
    near = found.join(edge.select("pattern", "bin", "before"), ["pattern", "bin"])
    upto = Window.partitionBy("pattern").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    near = near.withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(upto), F.lit(0)))
    last = {p: (d, int(b)) for p, d, b in near.where(
        (F.col("before") < rest(F.col("pattern"))) & (F.col("before") + F.col("size") >= rest(F.col("pattern"))))
        .groupBy("pattern").agg(F.min("draw"), F.min("before")).collect()}

    key = F.col("_pattern")
    edge_draw = _lookup({p: d for p, (d, _) in last.items()}, "long")(key)
    cut = _lookup({p: part[p] - b for p, (_, b) in last.items()}, "long")(key)
    extra = F.when(F.col("_draw") < edge_draw, F.col("size")).when(F.col("_draw") == edge_draw, cut).otherwise(0)
    taken = F.coalesce(_lookup(whole, "long")(key) * F.col("size"), F.lit(0)) + extra
    return rows.withColumn("taken", taken.cast("long")).drop("_pattern", "_draw")


def _lookup(values: dict[str, int], kind: str) -> Callable[[Column], Column]:
    """A small table as an expression."""
    table = F.from_json(F.lit(json.dumps({k: str(v) for k, v in values.items()})), "map<string,string>")
    return lambda key: F.try_element_at(table, key).cast(kind)


def by_turns(weights: tuple[int, ...], percent: int, most: int) -> Callable[[dict], dict]:
    """Quotas for sources in the order of their names, null last, that take the weights in turn."""
    def quotas(sizes: dict) -> dict:
        names = sorted(sizes, key=lambda s: (s is None, s or ""))
        turn = {s: weights[k % len(weights)] for k, s in enumerate(names)}
        return share_out(sizes, turn, Fraction(sum(sizes.values()) * percent, 100), most)
    return quotas


WEIGHTS, PERCENT, MOST = (3, 1, 2), 150, 2


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus, sources weighing 3, 1, 2 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    kept: dict = {}

    def quotas(sizes: dict) -> dict:
        kept.update({s: (sizes[s], q) for s, q in by_turns(WEIGHTS, PERCENT, MOST)(sizes).items()})
        return {s: q for s, (_, q) in kept.items()}

    mix = mix_sources(docs, F.array("source"), word_count("text"), quotas, MOST)
    named = lambda k, kind: F.coalesce(
        _lookup({s: v[k] if k == 0 else float(v[k]) for s, v in kept.items() if s is not None}, kind)(F.col("source")),
        F.when(F.col("source").isNull(), F.lit(kept[None][k] if k == 0 else float(kept[None][k]))) if None in kept else F.lit(None)).cast(kind)
    return mix.select("doc_id", "size", named(0, "long").alias("source_size"), named(1, "double").alias("target"), "taken")
