"""Shared openings of conversations, found with double-array tries.

Each distinct sequence of turns from the start of conversations is a node. What conversations share needs to be
processed and stored once only, so the nodes tell what caching or packing by prefix saves.

Equal conversations count as one from the start. The rest is dealt out by the shortest opening that few
enough of them share; each such group becomes a trie of its own, in which all states of a block
of groups share two arrays. The few longer-shared openings above get their figures by merging those of all tries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import whole_groups
from strata.llm.textblocks import mix
from strata.operators.joins import join_dimension
from strata.session import cut_lineage

#: An opening shared by different conversations with more turns than this in all is split by the next turn.
TURNS_PER_TRIE = 500_000
#: Ids that are joined into one piece of text before they are hashed.
IDS_PER_PIECE = 1_000
#: Cells of a double array among which a place for siblings is sought at a time.
TRIED = 256
NO_ENDS = hashlib.sha256().hexdigest()

_STEP = 0x9E3779B97F4A7C15 | 1


def conversation_turns(rows: DataFrame, words: Column, id_column: str = "conv_id", order_column: str = "turn",
                       text_columns: tuple[str, ...] = ("role", "text")) -> DataFrame:
    """One row for each conversation: ``conv_id`` and ``turns``, each with the hashes ``a`` and ``b`` and its ``words``.

    Turns are in order, those without a number first, and equally numbered ones by their
    hashes. Null texts count as empty. Rows without a conversation belong to none and are left out.
    """
    texts = [F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in text_columns]
    turn = F.struct(F.col(f"`{order_column}`").alias("at"), F.xxhash64(*texts).alias("a"), F.xxhash64(F.lit(1), *texts).alias("b"),
                    F.coalesce(words, F.lit(0)).cast("long").alias("words"))
    grouped = rows.where(F.col(f"`{id_column}`").isNotNull()).select(F.col(f"`{id_column}`").cast("long").alias("conv_id"), turn.alias("turn"))
    return grouped.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["a"], t["b"], t["words"])).alias("turns"))


def _openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds two keys for each opening of each conversation: what it says up to each of its turns."""
    for batch in batches:
        turns = batch.column("turns")
        sizes = np.asarray(turns.value_lengths())
        bounds = np.append(0, np.cumsum(sizes))
        a, b, _ = (x.to_numpy() for x in turns.flatten().flatten())
        power = np.full(int(sizes.max(initial=0)) + 1, _STEP, np.uint64)
        power[0] = 1
        power = np.multiply.accumulate(power)
        at = np.arange(len(a)) - np.repeat(bounds[:-1], sizes)
        keys = []
        for values in (a, b):
            sums = np.append(np.uint64(0), np.cumsum(mix(values.view(np.uint64)) * power[at]))
            keys.append(mix(sums[1:] - np.repeat(sums[bounds[:-1]], sizes) + at.astype(np.uint64) + np.uint64(1)).view(np.int64))
        offsets = pa.array(bounds.astype(np.int32))
        steps = pa.StructArray.from_arrays([pa.array(keys[0]), pa.array(keys[1]), turns.flatten().field(2)], names=["a", "b", "words"])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.ListArray.from_arrays(offsets, turns.flatten()), pa.ListArray.from_arrays(offsets, steps)],
                                         names=["conv_id", "turns", "openings"])


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids in order become pieces of comma-joined text, each of one group."""
    for batch in batches:
        a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
        turns = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else np.zeros(0, int)
        cuts = np.union1d(turns, np.arange(0, len(a), IDS_PER_PIECE))
        ends = np.append(cuts[1:], len(a))
        yield pa.RecordBatch.from_arrays([
            pa.array(a[cuts]), pa.array(b[cuts]), pa.array(ids[cuts]), pa.array(ends - cuts),
            pa.array([",".join(map(str, ids[s:e].tolist())) for s, e in zip(cuts.tolist(), ends.tolist())], pa.string())],
            names=["a", "b", "conv_id", "n", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each group of pieces: its smallest id, how many there are, and the digest of all of them."""
    def row():
        return pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([count], pa.int64()), pa.array([digest.hexdigest()])],
                                          names=["conv_id", "n", "ends_sha256"])
    group, done = None, []
    for batch in batches:
        for a, b, least, n, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if (a, b) != group:
                if group is not None:
                    done.append(row())
                group, first, count, digest = (a, b), least, 0, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
            count += n
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if group is not None:
        yield row()


class DoubleArray:
    """A trie over dense codes. State ``s`` leads by code ``c`` to state ``base[s] + c``, if ``check`` has ``s`` there."""

    def __init__(self, parents: np.ndarray, codes: np.ndarray):
        """Edge k leads from node ``parents[k]`` to node k + 1 by ``codes[k]``; node 0 is the root."""
        nodes = len(parents) + 1
        # Codes are numbered anew as nodes meet them, so that siblings lie close together.
        known, met = np.unique(codes, return_index=True)
        self.rank = np.full(int(codes.max(initial=0)) + 1, -1)
        self.rank[known[np.argsort(met)]] = np.arange(len(known))
        codes = self.rank[codes]
        order = np.argsort(parents, kind="stable")
        sizes = np.bincount(parents, minlength=nodes)
        starts = np.cumsum(sizes) - sizes
        used = np.zeros(nodes + int(codes.max(initial=0)) + 2, bool)
        used[0] = True
        base, low = np.zeros(nodes, np.int64), 1
        several = np.flatnonzero(sizes > 1)
        for node in several[np.argsort(-sizes[several], kind="stable")].tolist():
            own = np.sort(codes[order[starts[node]: starts[node] + sizes[node]]])
            own, first = own - own[0], int(own[0])
            while True:
                if low + TRIED + own[-1] >= len(used):
                    used = np.append(used, np.zeros(len(used) + TRIED, bool))
                free = np.flatnonzero(~used[low: low + TRIED]) + low
                if (place := next((f for f in free.tolist() if not used[f + own].any()), None)) is not None:
                    break
                low += TRIED  # too full for siblings; single children fill the gaps
            base[node] = place - first
            used[place + own] = True
        single = np.flatnonzero(sizes == 1)
        free = np.flatnonzero(~used)
        if len(free) < len(single):
            free = np.append(free, np.arange(len(used), len(used) + len(single) - len(free)))
        base[single] = free[: len(single)] - codes[order[starts[single]]]
        #: The state of each node.
        self.state = np.append(0, base[parents] + codes)
        self.base, self.check = np.zeros(int(self.state.max()) + 1, np.int64), np.full(int(self.state.max()) + 1, -1)
        self.base[self.state] = base
        self.check[self.state[1:]] = self.state[parents]

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The states that follow, -1 where there are none."""
        found = self.base[states] + self.rank[codes]
        inside = (found >= 0) & (found < len(self.check))
        return np.where(inside & (self.check[np.where(inside, found, 0)] == states), found, -1)


def build(codes: np.ndarray, bounds: np.ndarray) -> DoubleArray:
    """The trie of sequences of dense codes, given one after the other with their bounds."""
    sizes = np.diff(bounds)
    width, node, nodes = int(codes.max(initial=0)) + 1, np.zeros(len(sizes), np.int64), 1
    parents, labels = [], []
    for depth in range(int(sizes.max(initial=0))):
        going = np.flatnonzero(sizes > depth) if not depth else going[sizes[going] > depth]
        found, at = np.unique(node[going] * width + codes[bounds[going] + depth], return_inverse=True)
        parents.append(found // width)
        labels.append(found % width)
        node[going] = nodes + at
        nodes += len(found)
    none = np.zeros(0, np.int64)
    return DoubleArray(np.concatenate([none, *parents]), np.concatenate([none, *labels]))


def _trie_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, _ in whole_groups(batches, "root"):
        table = table.combine_chunks()
        ids, copies, above = (table.column(c).to_numpy() for c in ("conv_id", "n", "shared"))
        turns = table.column("turns").combine_chunks()
        bounds = np.append(0, np.cumsum(np.asarray(turns.value_lengths())))
        a, b, words = (x.to_numpy() for x in turns.flatten().flatten())
        order = np.lexsort((b, a))
        fresh = np.append(True, (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1]))
        codes = np.empty(len(a), np.int64)
        codes[order] = np.cumsum(fresh) - 1

        trie = build(codes, bounds)
        size = len(trie.check)
        first, convs, last, depth = np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
        state, going, levels = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for d in range(int(np.diff(bounds).max())):
            going = going[np.diff(bounds)[going] > d]
            state[going] = now = trie.step(state[going], codes[bounds[going] + d])
            np.minimum.at(first, now, ids[going])
            np.add.at(convs, now, copies[going])
            last[now] = words[bounds[going] + d]
            depth[now] = d + 1 + above[going]
            levels.append(np.unique(now))
        saved = np.where(trie.check >= 0, (convs - 1) * last, 0)
        children = np.bincount(trie.check[trie.check > 0], minlength=size)
        leaves = ((children == 0) & (trie.check >= 0)).astype(np.int64)
        for level in reversed(levels[1:]):
            np.add.at(saved, trie.check[level], saved[level])
            np.add.at(leaves, trie.check[level], leaves[level])

        states = np.flatnonzero(trie.check >= 0)
        ends = np.full(size, -1)
        ends[state] = np.arange(len(ids))
        digests = table.column("ends_sha256").combine_chunks().take(pa.array(ends[states], mask=ends[states] < 0))
        roots = np.full(size, -1)
        firsts = np.flatnonzero(np.diff(bounds))
        roots[trie.step(np.zeros(len(firsts), np.int64), codes[bounds[firsts]])] = firsts
        chains = table.column("above").combine_chunks().take(pa.array(roots[states], mask=roots[states] < 0))
        parents = trie.check[states]
        yield pa.RecordBatch.from_arrays([
            pa.array(first[states]), pa.array(depth[states]), pa.array(first[parents], mask=parents == 0), pa.array(convs[states]), pa.array(children[states]),
            pa.array(leaves[states]), pa.array(saved[states]), digests.fill_null(NO_ENDS), chains],
            names=["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "above"])


_KEYS = "array<struct<a:long,b:long,words:long>>"
_FIGURES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _ends(convs: DataFrame) -> DataFrame:
    """For each distinct conversation its smallest id, how many are equal, and the digest of their ids."""
    last = F.get("openings", F.size("openings") - 1)
    keys = convs.select(F.coalesce(last["a"], F.lit(0)).alias("a"), F.coalesce(last["b"], F.lit(0)).alias("b"), "conv_id")
    slices = int(convs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = keys.repartitionByRange(slices, "a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        _join_ids, "a long, b long, conv_id long, n long, ids string")
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_hash_ids, "conv_id long, n long, ends_sha256 string")


def prefix_nodes(convs: DataFrame, turns_per_trie: int = TURNS_PER_TRIE) -> DataFrame:
    """All distinct openings of conversations, given as ``conv_id`` (unique) and ``turns``, as ``conversation_turns`` gives them.

    Returns for each opening ``conv_id``, the smallest one that starts with it; ``depth``, its turns;
    ``parent_conv_id``, that of the opening without its last turn; ``n_convs`` that start with it;
    ``n_children``, distinct next turns; ``n_leaves``, openings from here on without any; ``saved_tokens``, the words of last turns
    of all openings from here on, counted for each conversation but the first; and ``ends_sha256``, the digest of the ids of
    the conversations that end here, ascending and joined by commas. The empty opening has depth 0, and all
    conversations start with it, those without turns too. Without conversations there are no openings.

    The turns of one conversation are handled together, at 24 bytes each.
    """
    convs = cut_lineage(convs.select("conv_id", "turns").mapInArrow(_openings, f"conv_id long, turns {_KEYS}, openings {_KEYS}"))
    distinct = cut_lineage(_ends(convs).join(convs, "conv_id"))

    openings = distinct.select("conv_id", F.size("turns").alias("size"), F.posexplode("openings").alias("at", "opening")).select(
        "conv_id", "size", "at", F.struct("opening.a", "opening.b").alias("key"))
    shared = openings.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("turns")).where((F.col("n") > 1) & (F.col("turns") > turns_per_trie)).select("key")
    depths = join_dimension(openings, cut_lineage(shared), "key").groupBy("conv_id").agg(F.count("*").cast("int").alias("shared"))
    dealt = distinct.join(depths, "conv_id", "left").withColumn("shared", F.coalesce("shared", F.lit(0)))
    empty = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("words")))
    dealt = dealt.withColumn("above", F.concat(empty, F.slice("openings", F.lit(1), F.col("shared"))))

    below = dealt.where(F.size("turns") > F.col("shared")).select(
        F.get("openings", F.col("shared"))["a"].alias("root"), "conv_id", "n", "ends_sha256", "above", F.col("shared").cast("long").alias("shared"),
        # A trie starts from the opening itself, as another one may go on with the same turn.
        F.concat(F.slice("openings", F.col("shared") + 1, F.lit(1)), F.slice("turns", F.col("shared") + 2, F.size("turns"))).alias("turns"))
    nodes = cut_lineage(below.repartition("root").sortWithinPartitions("root").mapInArrow(
        _trie_nodes, f"conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, above {_KEYS}"))

    # What lies above the tries: their roots and the conversations that end before them add up to it.
    tops = nodes.where("above is not null").select("conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(1).alias("child"), F.lit(None).cast("string").alias("ends"), "above")
    ended = dealt.where(F.size("turns") <= F.col("shared")).select("conv_id", "n", F.lit(0), F.lit(0), F.lit(0), "ends_sha256", "above")
    parts = tops.union(ended).select("*", F.posexplode("above").alias("depth", "own"))
    here = F.col("depth") == F.size("above") - 1
    upper = cut_lineage(parts.groupBy("depth", F.struct("own.a", "own.b").alias("key")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"),
        F.sum(F.when(here, F.col("child")).otherwise(0)).alias("tries"), F.max(F.when(here, F.col("ends"))).alias("ends"),
        F.max("own.words").alias("words"), F.min(F.slice("above", F.lit(1), F.col("depth") + 1)).alias("above")))
    own = upper.select("depth", ((F.col("n_convs") - 1) * F.col("words")).alias("own"), F.posexplode("above").alias("at", "to"))
    own = own.groupBy(F.struct("to.a", "to.b").alias("key"), F.col("at").alias("depth")).agg(
        F.sum("own").alias("own"), F.count_if(F.col("depth") == F.col("at") + 1).alias("children"))
    key = lambda chain, at: F.when(at >= 0, F.struct(F.get(chain, at)["a"].alias("a"), F.get(chain, at)["b"].alias("b")))
    upper = upper.join(own, ["key", "depth"]).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "n_convs", (F.col("tries") + F.col("children")).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved") + F.col("own")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"), "key", key(F.col("above"), F.col("depth") - 1).alias("parent"))
    upper = cut_lineage(upper)

    names = upper.select(F.col("key").alias("parent"), F.col("conv_id").alias("_parent"))
    top = join_dimension(nodes.withColumn("parent", key(F.col("above"), F.size("above") - 1)), names, "parent", "left")
    top = top.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    upper = join_dimension(upper, names, "parent", "left").withColumn("parent_conv_id", F.col("_parent"))
    return top.select(_FIGURES).union(upper.select(_FIGURES))
