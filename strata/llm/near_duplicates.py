"""Near-duplicate documents by set sketches of word shingles.

Each distinct shingle set gets a sketch of ``REGISTERS`` or more truncated, exponentially
spaced minima. Sketches merge by taking the larger register, and equal registers are
the likelier the more two sets overlap, so bands of registers find candidates. The
joint likelihood of two sketches then rules out pairs that can't reach the
threshold, and the full sets decide about the rest.

Texts with equal sets count as one from the start. What remains is compared in blocks
of bounded size inside tasks, which return spanning edges only, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.groups import in_block_pairs, spanning_edges, whole_groups
from strata.llm.shingles import SHINGLE_WORDS, shingle_blocks
from strata.llm.textblocks import gives_back, mix
from strata.operators.components import components
from strata.session import cut_lineage

#: Registers of a sketch for a threshold of ``PERCENT``, those of a band, and the most for any threshold.
REGISTERS, PERCENT, BAND, MOST_REGISTERS = 64, 85, 4, 800
#: Spacing and rate of the registers: value k stands for minima from SPACING**-k to SPACING**(1-k), times RATE.
SPACING, RATE, TOP = 1.02, 20.0, 65_535
#: A pair is ruled out if the threshold is less likely than the best estimate by this log ratio (four standard errors).
RULED_OUT = 8.0
#: Members of a block that is compared within one task: sketches, and hashes of full sets.
SKETCHES_PER_BLOCK, SHINGLES_PER_BLOCK = 4096, 2_000_000

_FACTORS = (mix(np.arange(101, 101 + MOST_REGISTERS, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_TERMS = mix(np.arange(901, 901 + MOST_REGISTERS, dtype=np.uint64)).astype(np.uint32)


def registers_for(percent: int) -> int:
    """How many registers lose no more pairs at the threshold, for want of an equal band, than ``REGISTERS`` do at ``PERCENT``."""
    missed = lambda share: np.log1p(-min(max(share, 1), 99) ** BAND / 100 ** BAND)
    return int(min(MOST_REGISTERS, max(REGISTERS, BAND * np.ceil(REGISTERS / BAND * missed(PERCENT) / missed(percent)))))


def registers(hashes: np.ndarray, bounds: np.ndarray, count: int = REGISTERS) -> np.ndarray:
    """A row of register values for each set, given by its bounds in ``hashes``; no set may be empty."""
    least = np.empty((len(bounds) - 1, count), np.uint32)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    for k in range(count):
        spread = low * _FACTORS[k]
        spread += _TERMS[k]
        least[:, k] = np.minimum.reduceat(spread, bounds[:-1])
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SPACING)), 0, TOP).astype(np.uint16)


def _bands(sketches: np.ndarray) -> np.ndarray:
    words = np.ascontiguousarray(sketches).view(np.uint64)  # four registers of 16 bits each
    return mix(words + mix(np.arange(1, words.shape[1] + 1, dtype=np.uint64))).view(np.int64)


def _sketch(words: int, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in shingle_blocks(batch.column("text"), words):
                sizes = np.diff(bounds)
                some = np.flatnonzero(sizes)
                total, other = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
                sketches = np.zeros((len(sizes), count), np.uint16)
                if len(some):
                    starts = bounds[some]
                    total[some] = np.add.reduceat(hashes, starts)
                    other[some] = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts)
                    sketches[some] = registers(hashes, np.append(starts, len(hashes)), count)
                keys = _bands(sketches)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, len(sizes)), batch.column("mark").slice(first, len(sizes)), pa.array(sizes), pa.array(total.view(np.int64)), pa.array(other.view(np.int64)),
                    pa.array([x.tobytes() for x in sketches], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))],
                    names=["id", "mark", "n_shingles", "set_a", "set_b", "sketch", "bands"])
    return run


def plausible(one: np.ndarray, others: np.ndarray, size: float, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Whether a sketch and each of some others can belong to sets whose Jaccard similarity reaches the threshold.

    The counts of larger, smaller and equal registers are a draw from three
    probabilities that follow from both set sizes and the similarity.
    """
    larger, smaller = (one > others).sum(1), (one < others).sum(1)
    equal = one.shape[-1] - larger - smaller
    u, v = size / (size + sizes), sizes / (size + sizes)
    top = np.minimum(u / v, v / u)

    def likelihood(j):
        chance = lambda x: -np.log1p(-np.maximum(x, 0) * (SPACING - 1) / SPACING) / np.log(SPACING)
        more, less = np.maximum(chance(u - v * j), 1e-9), np.maximum(chance(v - u * j), 1e-9)
        return larger * np.log(more) + smaller * np.log(less) + equal * np.log(np.maximum(1 - more - less, 1e-9))

    at = likelihood(np.minimum(threshold, top))
    best = at
    for j in np.linspace(0, threshold, 18)[:-1]:
        best = np.maximum(best, likelihood(np.minimum(j, top)))
    return (top >= threshold - 1e-9) & (best - at <= RULED_OUT)


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _candidates(threshold: float, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "pair"):
            nodes, side = table.column("node").to_numpy(), table.column("side").to_numpy()
            sizes = table.column("n_shingles").to_numpy().astype(float)
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(-1, count)
            found = []
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                s, n = sketches[low:high], sizes[low:high]
                pairs = spanning_edges(side[low:high], lambda i, rest: plausible(s[i], s[rest], n[i], n[rest], threshold))
                found += [(nodes[low + i], nodes[low + j]) for i, j in pairs]
            yield _edges(found)
    return run


class Overlaps:
    """Sizes of the intersections of one set with others, without a matrix of all pairs.

    Only hashes that lie in two sets or more count; each gets a number, so that looking one up takes a step.
    """

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        numbers, times = np.unique(hashes, return_inverse=True, return_counts=True)[1:]
        shared = times[numbers] > 1
        self._numbers, self._has = numbers[shared].astype(np.int32), np.zeros(len(times), bool)
        self._bounds = np.append(0, np.cumsum(shared))[bounds]

    def __call__(self, one: int, others: np.ndarray) -> np.ndarray:
        own = self._numbers[self._bounds[one]: self._bounds[one + 1]]
        self._has[own] = True
        starts, sizes = self._bounds[others], self._bounds[others + 1] - self._bounds[others]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        found = np.append(0, np.cumsum(self._has[self._numbers[at]]))
        self._has[own] = False
        return found[ends] - found[ends - sizes]


def _links(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "pair"):
            nodes, side = table.column("node").to_numpy(), table.column("side").to_numpy()
            found = []
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                parts = [(h, np.diff(b)) for _, h, b in shingle_blocks(table.column("text").slice(low, high - low), words)]
                sizes = np.concatenate([n for _, n in parts])
                common = Overlaps(np.concatenate([h for h, _ in parts]), np.append(0, np.cumsum(sizes)))

                def linked(i, rest):
                    both = common(i, rest)
                    return 100 * both >= percent * (sizes[i] + sizes[rest] - both)
                found += [(nodes[low + i], nodes[low + j]) for i, j in spanning_edges(side[low:high], linked)]
            yield _edges(found)
    return run


def near_duplicates(docs: DataFrame, percent: int = 85, words: int = SHINGLE_WORDS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more, directly or through others.

    Returns a row for each row of ``docs``: its id, ``n_shingles``,
    ``component_id`` (the smallest id of its group), ``kept`` (true for one row
    of each group) and ``mark``, a hash of id and text. Texts are compared by words with A-Z in lower case. A null or
    empty text has no shingles and is a group of its own, as is any text without
    words. Of repeated rows one is kept. Rows without an id take part; a group
    has a null ``component_id`` only if all its ids are null. Other columns are ignored.
    """
    count = registers_for(percent)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).withColumn("mark", F.xxhash64("id", "text"))
    rows = cut_lineage(texts.mapInArrow(gives_back(_sketch(words, count)), "id long, mark long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>")
                       .withColumn("node", F.monotonically_increasing_id()))
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "node")
    sets = cut_lineage(rows.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(
        F.min(first).alias("first"), F.min(F.struct("node", "mark", "sketch", "bands")).alias("own")).select(
        "set_a", "set_b", "n_shingles", "first", "own.*"))

    keys = sets.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = keys.join(shared, "key").join(sets.select("node", "n_shingles", "sketch"), "node")
    members = in_block_pairs(members, "key", "node", F.ceil(F.col("members") / SKETCHES_PER_BLOCK))
    candidates = (members.select("pair", "side", "node", "n_shingles", "sketch").repartition("pair").sortWithinPartitions("pair")
                  .mapInArrow(gives_back(_candidates(percent / 100, count)), "a long, b long"))
    clusters = components(candidates)

    clusters = clusters.union(clusters.select(F.col("root").alias("node"), "root").distinct()).join(sets.select("node", "mark", "n_shingles"), "node")
    clusters = clusters.join(clusters.groupBy("root").agg(F.sum("n_shingles").alias("shingles"), F.count("*").alias("members")), "root")
    blocks = F.ceil(F.greatest(F.col("shingles") / SHINGLES_PER_BLOCK, F.col("members") / SKETCHES_PER_BLOCK))
    wanted = in_block_pairs(clusters, "root", "node", blocks).select("pair", "side", "node", "mark")
    links = wanted.join(texts, "mark").select("pair", "side", "node", "text").repartition("pair").sortWithinPartitions("pair").mapInArrow(gives_back(_links(words, percent)), "a long, b long")
    groups = components(links)

    sets = sets.select("set_a", "set_b", "first", "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = sets.groupBy("root").agg(F.min("first").alias("chosen"))
    named = sets.select("set_a", "set_b", "root").join(firsts, "root").select("set_a", "set_b", "chosen")
    out = rows.select("id", "mark", "n_shingles", "node", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    return out.select(F.col("id").alias(id_column), "n_shingles",
                      F.when(F.col("chosen").isNull(), F.col("id")).otherwise(F.col("chosen.id")).alias("component_id"),
                      F.coalesce(F.col("chosen.node") == F.col("node"), F.lit(True)).alias("kept"), "mark")


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **how) -> DataFrame:
    """The documents without near duplicates: one row of each group, with all its columns."""
    kept = near_duplicates(docs, id_column=id_column, text_column=text_column, **how).where("kept").select(F.col("mark").alias("_mark"))
    rows = docs.withColumn("_mark", F.xxhash64(F.col(id_column).cast("long"), text_column))
    return rows.join(kept, "_mark", "left_semi").dropDuplicates(["_mark"]).select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: links from 85% overlap of five-word shingles."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).drop("mark")
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
