"""Lines that many documents share, kept in one of them only, while documents come and go.

An index holds which document has which line, as a log of references that documents add and later take
back. Their sum gives exact counts. Lines that enough documents share are also put into cuckoo filters, one
chain for each shard of lines. A filter can forget a line again, never misses one it holds, and lets few
others pass, so only few lines of a text need an exact look-up. Removing documents therefore undoes what adding them did.

Shards with many references, such as those of a line that a third of all documents have, are
split, and each part gets its own copy of the shard's filters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.textblocks import SpanHash, lower_ascii, mix, text_blocks, word_bounds
from strata.session import cut_lineage

#: Lines that count: of at least so many characters, in at least so many documents.
LEAST_CHARS, LEAST_DOCS = 20, 3
#: Filters are dealt out by line to so many shards; a task holds those of one.
SHARDS = 64
#: References that one task looks up.
LOOKED_UP = 1_000_000
SLOTS, FULL = 4, 0.8


def line_keys(column: pa.Array, least_chars: int) -> Iterator[tuple[int, list, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first row, the texts as bytes, each text's bounds in the lines, the
    start of each line in its text, and the two hashes of its key, both 0 if the key has fewer characters than ``least_chars``.

    A key is the line with A-Z in lower case, without white space at its ends.
    """
    for block in text_blocks(column):
        data, offsets = block.data, block.offsets
        breaks = np.flatnonzero(data == 10)
        starts = np.sort(np.concatenate([breaks + 1, offsets[:-1]]), kind="stable")
        bounds = np.append(0, np.cumsum(np.diff(np.searchsorted(breaks, offsets)) + 1))
        lower = lower_ascii(data)
        begin, end, first = word_bounds(data, np.append(starts, len(data)))
        # Where a text ends with a line break, its last line is empty and starts where the next text does.
        some = np.flatnonzero(np.diff(first))
        begin, end = begin[first[some]], end[first[some + 1] - 1]
        chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        long_ = chars[end] - chars[begin] >= least_chars
        some, begin, end = some[long_], begin[long_], end[long_]
        a, b = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
        if len(some):
            a[some], b[some] = SpanHash(lower)(begin, end), SpanHash(255 - lower)(begin, end)
            a[some] |= np.uint64(1)  # never 0
        texts = [data[s:e] for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield block.first, texts, bounds, starts - np.repeat(offsets[:-1], np.diff(bounds)), a, b


def _references(least_chars: int):
    """Each text's lines that count, once for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, bounds, _, a, b in line_keys(batch.column("text"), least_chars):
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                some = np.flatnonzero(a)
                some = some[np.lexsort((b[some], a[some], text[some]))]
                t, a, b = text[some], a[some], b[some]
                fresh = np.append(True, (t[1:] != t[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(t)]
                rows = pa.array(t[fresh] + first)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), batch.column("mark").take(rows), pa.array(a[fresh].view(np.int64)), pa.array(b[fresh].view(np.int64))],
                                                 names=["id", "mark", "a", "b"])
    return run


class CuckooFilter:
    """Fingerprints of keys, each in one of two buckets of four, so that they can be taken out again.

    Keys are pairs of 64-bit hashes. The two buckets of a key in a smaller filter follow from those in a larger one.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells.reshape(-1, SLOTS)

    @classmethod
    def for_keys(cls, count: int) -> CuckooFilter:
        return cls(np.zeros(SLOTS << max(4, int(np.ceil(np.log2(max(1, count) / FULL / SLOTS)))), np.uint16))

    def room(self) -> int:
        return int(self.cells.size * FULL) - int(np.count_nonzero(self.cells))

    def _places(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = (b >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        return marks, (a >> np.uint64(8)).astype(np.int64) & (len(self.cells) - 1)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(marks.astype(np.uint64)).astype(np.int64) & (len(self.cells) - 1))

    def add(self, a: np.ndarray, b: np.ndarray, turns: int = 500) -> bool:
        """Put in all keys; if they don't fit, none."""
        before, draw = self.cells.copy(), np.random.default_rng(len(a))
        marks, buckets = self._places(a, b)
        for _ in range(turns):
            if not len(marks):
                return True
            order = np.argsort(buckets, kind="stable")
            marks, buckets = marks[order], buckets[order]
            rank = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
            taken = self.cells[buckets] != 0
            fits = rank < SLOTS - taken.sum(1)
            slots = np.argsort(taken, axis=1, kind="stable")
            self.cells[buckets[fits], slots[fits, rank[fits]]] = marks[fits]
            marks, buckets, rank = marks[~fits], buckets[~fits], rank[~fits]
            # One of those left at each full bucket takes the place of another; all left go on to their other bucket.
            pushing = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])[: len(buckets)])
            slot = draw.integers(0, SLOTS, len(pushing))
            marks[pushing], self.cells[buckets[pushing], slot] = self.cells[buckets[pushing], slot], marks[pushing].copy()
            buckets = self._other(marks, buckets)
        self.cells = before
        return False

    def has(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        marks, buckets = self._places(a, b)
        return (self.cells[buckets] == marks[:, None]).any(1) | (self.cells[self._other(marks, buckets)] == marks[:, None]).any(1)

    def remove(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Take out one fingerprint for each key that the filter has; tells which ones those were."""
        marks, buckets = self._places(a, b)
        gone = np.zeros(len(marks), bool)
        for k, (mark, one, two) in enumerate(zip(marks, buckets.tolist(), self._other(marks, buckets).tolist())):
            for bucket in (one, two):
                if not gone[k] and len(at := np.flatnonzero(self.cells[bucket] == mark)):
                    self.cells[bucket, at[0]] = 0
                    gone[k] = True
        return gone


def _chain(table: pa.Table) -> list[CuckooFilter]:
    parts = sorted(zip(table.column("part").to_pylist(), table.column("cells").to_pylist()))
    return [CuckooFilter(np.frombuffer(cells, np.uint16).copy()) for _, cells in parts]


def _hashes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(table.column(c).to_numpy().view(np.uint64) for c in ("a", "b"))


def _update(filters: pa.Table, changes: pa.Table) -> pa.Table:
    """The shard's filters after some lines left and others came. A full chain gets a larger filter at its end."""
    chain = _chain(filters)
    shard = (changes if changes.num_rows else filters).column("shard")[0].as_py()
    enters = changes.column("enters").to_numpy()
    a, b = _hashes(changes)
    left = np.flatnonzero(~enters)
    for held in reversed(chain):  # the largest first: what is equal there is equal in smaller ones, too
        left = left[~held.remove(a[left], b[left])]
    a, b = a[enters], b[enters]
    if len(a) and not (chain and chain[-1].room() >= len(a) and chain[-1].add(a, b)):
        size = max(len(a), chain[-1].cells.size if chain else 0)
        while not (larger := CuckooFilter.for_keys(size)).add(a, b):
            size *= 2
        chain.append(larger)
    return pa.table({"shard": pa.array([shard] * len(chain), pa.int32()), "part": pa.array(range(len(chain)), pa.int32()), "cells": pa.array([f.cells.tobytes() for f in chain], pa.binary())})


def _passing(lines: pa.Table, filters: pa.Table) -> pa.Table:
    """The references whose line one of the shard's filters holds."""
    a, b = _hashes(lines)
    found = np.zeros(len(a), bool)
    for held in _chain(filters):
        found |= held.has(a, b)
    return lines.filter(pa.array(found))


def _strip(least_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drops = batch.column("drop")
            counts, dropped, digests, rest = [], [], [], []
            for first, texts, bounds, starts, a, b in line_keys(batch.column("text"), least_chars):
                keys = a ^ mix(b)
                counts += np.diff(bounds).tolist()
                for k, text in enumerate(texts):
                    drop, gone = drops[first + k].as_py(), 0
                    if drop:
                        own = slice(bounds[k], bounds[k + 1])
                        listed = np.array([(d["a"], d["b"]) for d in drop], np.int64).view(np.uint64)
                        out = np.isin(keys[own], listed[:, 0] ^ mix(listed[:, 1])) & (a[own] != 0)
                        at, gone = np.append(starts[own], len(text) + 1).tolist(), int(out.sum())
                        kept = b"\n".join([text[at[i]: at[i + 1] - 1].tobytes() for i in np.flatnonzero(~out).tolist()])
                    else:
                        kept = text.tobytes()
                    dropped.append(gone)
                    digests.append(hashlib.sha256(kept).hexdigest())
                    rest.append(kept)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digests, pa.string()), pa.array(rest, pa.binary()).cast(pa.string())],
                names=["row", "n_lines", "n_dropped", "kept_sha256", "text"])
    return run


def _shard(shards: int):
    return F.pmod(F.xxhash64("a", "b"), F.lit(shards)).cast("int").alias("shard")


@dataclass(frozen=True)
class LineIndex:
    """Which documents have which lines. ``add`` and ``remove`` return a new index and leave this one as it is.

    A line counts if it has at least ``least_chars`` characters without white space at
    its ends; A-Z count as lower case. Lines that at least ``least_docs`` documents have are common. Rows with the same
    id are one document, and so are all rows without an id, which comes before all others.
    """

    least_docs: int = LEAST_DOCS
    least_chars: int = LEAST_CHARS
    shards: int = SHARDS
    id_column: str = "doc_id"
    text_column: str = "text"
    #: Log of references (``a``, ``b``, ``id``, ``n``), and of common lines the number of documents and the last one.
    references: DataFrame | None = None
    common: DataFrame | None = None
    filters: DataFrame | None = None

    def _texts(self, docs: DataFrame) -> DataFrame:
        others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != self.text_column])
        texts = docs.select(others.alias("row"), F.col(f"`{self.id_column}`").cast("long").alias("id"), F.col(f"`{self.text_column}`").alias("text"))
        return texts.withColumn("mark", F.xxhash64("id", "text"))

    def _lines(self, docs: DataFrame) -> DataFrame:
        return self._texts(docs).select("id", "mark", "text").mapInArrow(_references(self.least_chars), "id long, mark long, a long, b long")

    def _changed(self, docs: DataFrame, sign: int) -> LineIndex:
        change = cut_lineage(self._lines(docs).groupBy("a", "b", "id").agg((F.count("*") * sign).alias("n")))
        log, old = change, self.common
        if self.references is not None:
            lines = change.select("a", "b").distinct()
            whole = self.references.union(change)
            log, old = whole.join(lines, ["a", "b"], "left_semi"), self.common.join(lines, ["a", "b"], "left_semi")
        held = log.groupBy("a", "b", "id").agg(F.sum("n").alias("n")).where("n > 0")
        common = cut_lineage(held.groupBy("a", "b").agg(F.count("*").alias("docs"), F.max("id").alias("last")).where(F.col("docs") >= self.least_docs))
        changes = common.select("a", "b", F.lit(True).alias("enters"))
        if old is not None:
            changes = changes.join(old, ["a", "b"], "left_anti").union(old.join(common, ["a", "b"], "left_anti").select("a", "b", F.lit(False)))
        schema = "shard int, part int, cells binary"
        filters = self.filters if self.filters is not None else docs.sparkSession.createDataFrame([], schema)
        filters = filters.groupBy("shard").cogroup(changes.withColumn("shard", _shard(self.shards)).groupBy("shard")).applyInArrow(_update, schema)
        if old is not None:
            common = cut_lineage(self.common.join(lines, ["a", "b"], "left_anti").union(common))
        return replace(self, references=change if self.references is None else whole, common=common, filters=cut_lineage(filters))

    def add(self, docs: DataFrame) -> LineIndex:
        return self._changed(docs, 1)

    def remove(self, docs: DataFrame) -> LineIndex:
        """Take back documents, given with the texts with which they were added."""
        return self._changed(docs, -1)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop every common line from each text, except in the document with the largest id of those that have it.

        Returns a row for each input row: ``row`` (its other columns), ``n_lines`` before,
        ``n_dropped``, ``kept_sha256`` of what is left, and that as ``text``. A null or empty text is one empty line.
        """
        lines = cut_lineage(self._lines(docs).withColumn("shard", _shard(self.shards)))
        parts = lines.groupBy("shard").agg(F.ceil(F.count("*") / LOOKED_UP).cast("int").alias("parts"))
        parts = F.broadcast(cut_lineage(parts))  # one row for each shard
        every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("piece")
        dealt = lines.join(parts, "shard").withColumn("piece", F.pmod(F.xxhash64("mark"), F.col("parts")).cast("int")).drop("parts")
        filters = self.filters.join(parts, "shard").select("shard", "part", "cells", every)
        found = dealt.groupBy("shard", "piece").cogroup(filters.groupBy("shard", "piece")).applyInArrow(_passing, dealt.schema)
        common = self.common.withColumn("shard", _shard(self.shards)).join(parts, "shard").select("a", "b", "last", every)
        elsewhere = found.join(common, ["a", "b", "piece"]).where(~F.col("id").eqNullSafe(F.col("last")))
        drops = elsewhere.groupBy("mark").agg(F.collect_set(F.struct("a", "b")).alias("drop"))
        texts = self._texts(docs).join(drops, "mark", "left").select("row", "text", "drop")
        schema = texts.select("row").schema.add("n_lines", "long").add("n_dropped", "long").add("kept_sha256", "string").add("text", "string")
        return texts.mapInArrow(_strip(self.least_chars), schema)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text of ``documents`` once lines that three or more have are in the last one only."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return LineIndex().add(docs).clean(docs).select("row.doc_id", "n_lines", "n_dropped", "kept_sha256")
