"""Fingerprints of texts that differ little where few characters were edited.

All texts are read by the same random walk: at each step, shared random bits tell for
the character at hand whether to move on to the next one or to read it again. After an edit, two
walks soon fall into step again, so the number of steps at which they read different
characters follows the edit distance. A fingerprint samples what the walk reads at evenly spaced
steps. The space doubles with the length of the text, so every second sample of a shorter text meets one of a longer text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.groups import in_block_pairs, spanning_edges, whole_groups
from strata.llm.textblocks import mix
from strata.session import cut_lineage

#: Steps whose random bits are all different; then they repeat.
PERIOD = 4096
#: A text of which the walk would be sampled more often than this has its samples twice as far apart.
MOST_SAMPLES = 256
#: Characters that walk side by side.
CHARACTERS = 4_000_000
#: Bands come from stretches of so many samples, shorter ones in texts with all steps sampled; each takes so many of its digits.
STRETCH, SHORT_STRETCH, BAND_DIGITS = 64, 16, 6
#: Fingerprints of a band that are compared within one task.
PRINTS_PER_BLOCK = 4096

#: Which samples of a stretch its bands take.
_PICKS = {size: [np.sort(np.random.default_rng(k).permutation(size)[:BAND_DIGITS]) for k in range(2)] for size in (STRETCH, SHORT_STRETCH)}
_MOVES = (mix(np.arange(PERIOD * 256, dtype=np.uint64)) & np.uint64(1)).astype(np.int64).reshape(PERIOD, 256)
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def spacing(length: int) -> int:
    """The binary logarithm of the steps between samples of a text with so many characters, of which each takes two steps on average."""
    return max(0, (2 * length // MOST_SAMPLES).bit_length())


def fingerprints(texts: list[np.ndarray]) -> list[str]:
    """For each text, given as code points, two hexadecimal digits for its spacing and one for each sampled step until its end."""
    out: list[str] = [""] * len(texts)
    order = sorted(range(len(texts)), key=lambda k: len(texts[k]))
    while order:
        space, size, count = spacing(len(texts[order[0]])), 0, 0
        while count < len(order) and spacing(len(texts[order[count]])) == space and (not count or size + len(texts[order[count]]) <= CHARACTERS):
            size += len(texts[order[count]])
            count += 1
        for k, digits in zip(order[:count], _walk([texts[k] for k in order[:count]], space)):
            out[k] = f"{space:02x}{digits}"
        order = order[count:]
    return out


def _walk(texts: list[np.ndarray], space: int) -> list[str]:
    ends = np.cumsum([len(t) for t in texts])
    # A walk that is over may run on until the next sample, so there is room for it at the end.
    codes = np.concatenate([*texts, np.zeros((1 << space) + 1, np.uint32)]).astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(24)
    codes = codes.astype(np.uint8)
    at, alive = np.append(0, ends[:-1]), np.arange(len(texts))
    samples, sizes, step = [], np.zeros(len(texts), int), 0
    while True:
        on = at < ends
        alive, at, ends = alive[on], at[on], ends[on]
        if not len(alive):
            break
        column = np.zeros(len(texts), np.uint8)
        column[alive] = _DIGITS[codes[at] & 15]
        samples.append(column)
        sizes[alive] = len(samples)
        for step in range(step, step + (1 << space)):
            at += _MOVES[step % PERIOD][codes[at]]
        step += 1
    table = np.stack(samples, 1) if samples else np.zeros((len(texts), 0), np.uint8)
    return [row[:n].tobytes().decode() for row, n in zip(table, sizes.tolist())]


def _digits(prints: str, space: int) -> np.ndarray:
    """The samples of a fingerprint that a text with wider spacing has as well."""
    return np.frombuffer(prints.encode(), np.uint8)[2:][:: 1 << (space - int(prints[:2], 16))]


def likeness(a: str, b: str) -> float:
    """Share of the steps sampled in both texts at which they agree, of those of the longer one; 1 for two empty texts."""
    space = max(int(a[:2], 16), int(b[:2], 16))
    x, y = _digits(a, space), _digits(b, space)
    least, most = sorted((len(x), len(y)))
    return float((x[:least] == y[:least]).sum() / most) if most else 1.0


def _points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, "slice"):
        ids, guests, texts = table.column("id"), table.column("guest").to_pylist(), table.column("text").to_pylist()
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = low + guests[low:high].index(True)
            for first in range(low, own, 1024):
                last = min(own, first + 1024)
                points = [_points(t) for t in texts[first: last + 1]]
                edited = [np.concatenate([a[: len(a) - len(a) // 2], b[: len(a) // 2]]) for a, b in zip(points, points[1:])]
                prints = fingerprints(points + edited)
                plain, changed = prints[: len(points)], prints[len(points):]
                yield pa.RecordBatch.from_arrays([
                    ids[first:last].combine_chunks(), pa.array([len(p) for p in points[:-1]], pa.int64()),
                    pa.array([hashlib.sha256(e.tobytes().decode("utf-32-le").encode()).hexdigest() for e in edited]),
                    pa.array(plain[:-1]), pa.array(changed), pa.array(list(map(likeness, plain, changed))), pa.array(list(map(likeness, plain, plain[1:])))],
                    names=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, and an edited one whose second half is the start of the next text.

    The next text is that of the next smaller id, and after the smallest that of the largest; rows
    without an id come last, and rows with equal ids follow each other by a hash of their texts. Null
    texts count as empty. Returns the id, ``n_chars``, ``edited_sha256``, both
    fingerprints, and how like the text's own is to the edited text's and to the next text's.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("rank"), F.col(text_column).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.agg(F.percentile_approx("rank", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0]
    if bounds is None:
        bounds = []
    limits = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<bigint>")
    rows = rows.withColumn("own", F.size(F.filter(limits, lambda b: b >= F.col("rank"))).cast("long"))
    firsts = sorted(rows.groupBy("own").agg(F.max("rank")).collect())  # one row for each slice
    before = {top: firsts[k - 1][0] for k, (_, top) in enumerate(firsts)}
    visits = F.lit(None).cast("long")
    if before:
        visits = F.try_element_at(F.create_map(*[F.lit(x).cast("long") for pair in before.items() for x in pair]), F.col("rank"))
    places = F.array_compact(F.array(F.struct(F.col("own").alias("slice"), F.lit(False).alias("guest")),
                                     F.when(visits.isNotNull(), F.struct(visits.alias("slice"), F.lit(True).alias("guest")))))
    rows = rows.select("id", "rank", "text", F.inline(places))
    return (rows.repartition(parts, "slice").sortWithinPartitions("slice", "guest", F.desc("rank"), F.xxhash64("text")).select("slice", "guest", "id", "text")
            .mapInArrow(_compare, f"id {dict(rows.dtypes)['id']}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
            .withColumnRenamed("id", id_column))


def _band_keys(prints: str) -> list[int]:
    """Hashes of digits from all along a fingerprint, at its own spacing and at the next, where slightly longer texts have theirs."""
    own, keys = int(prints[:2], 16), []
    for space in (own, own + 1):
        digits, size = _digits(prints, space), STRETCH if space else SHORT_STRETCH
        if len(digits) < size:
            keys += [xxhash.xxh3_64_intdigest(digits.tobytes(), 0)] * (space == 0)
        for at in range(0, len(digits) - size + 1, size // 4):
            keys += [xxhash.xxh3_64_intdigest(digits[at + picks].tobytes(), (space << 32) + 2 * at + k + 1) for k, picks in enumerate(_PICKS[size])]
    return [key - (1 << 63) for key in keys]


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [_band_keys(p) for p in batch.column("print").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"])


def _links(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "pair"):
            ids, prints, side = table.column("id").to_numpy(), table.column("print").to_pylist(), table.column("side").to_numpy()
            found = []
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                near = lambda i, rest: np.array([likeness(prints[low + i], prints[low + j]) >= least for j in rest.tolist()])
                found += [(ids[low + i], ids[low + j], likeness(prints[low + i], prints[low + j])) for i, j in spanning_edges(side[low:high], near)]
            a, b, alike = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(alike, pa.float64())], names=["a", "b", "likeness"])
    return run


def close_texts(prints: DataFrame, least: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """Link texts whose fingerprints (column ``fingerprint``) are at least so much alike: ``a``, ``b`` and ``likeness``.

    All members of a band are compared, large bands in blocks. As a group of copies needn't be linked
    in all pairs, links are left out where others already connect both texts. Texts with equal fingerprints are
    linked to the one of them with the smallest id. Rows without an id or a fingerprint take no part.
    """
    prints = prints.select(F.col(id_column).cast("long").alias("id"), F.col("fingerprint").alias("print")).dropna()
    kinds = cut_lineage(prints.groupBy("print").agg(F.min("id").alias("id")).select("id", "print").mapInArrow(_bands, "id long, print string, keys array<long>"))
    equal = prints.join(kinds.select("print", F.col("id").alias("first")), "print").where("id <> first").select(
        F.col("first").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("likeness"))
    keys = kinds.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    dealt = in_block_pairs(keys.join(shared, "key"), "key", "id", F.ceil(F.col("members") / PRINTS_PER_BLOCK)).select("pair", "side", "id")
    links = (dealt.join(kinds.select("id", "print"), "id").repartition("pair").sortWithinPartitions("pair")
             .mapInArrow(_links(least), "a long, b long, likeness double"))
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness").union(equal).distinct()


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text of ``documents`` and of its edited form."""
    return compare_with_edits(spark.read.parquet(f"{folder}/documents.parquet"))
