"""Reject documents whose statistics are outliers for their language and source.

Each group gets a robust centre and covariance from the part of its documents that lie
closest together (the minimum covariance determinant). The search starts from several sets of documents, so that
a cluster of bad ones can't mislead it: all, those near the medians, and a few small draws. Concentration steps
improve each, and the smallest determinant wins. A document is
rejected if its Mahalanobis distance from the centre is too large for a normal one. All
documents count, and what leaves the executors is a few numbers for each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.textblocks import SpanHash, mix, text_blocks, word_bounds
from strata.session import cut_lineage

SYMBOLS = b"#*$%&|<>"
STATISTICS = ("x0", "x1", "x2", "x3")
#: Share of a group that makes up its core, and what its covariance is multiplied by to fit all of a normal group.
CORE, CONSISTENT = 0.75, 1.486
STEPS = 3
#: Starts that are small draws, and the documents that each is expected to have.
DRAWS, DRAWN = 4, 10
#: Models of groups are sent to all tasks up to this number of groups (some 50 MB); beyond it, they are joined by shuffle.
MOST_SENT = 100_000
#: Squared distance that one in 100,000 of a normal group exceeds, with four statistics.
CUTOFF = 28.5
#: Least standard deviation of each statistic: where a group agrees more closely than this, small deviations are still normal.
LEAST = (0.12, 0.25, 0.12, 0.12)


def _table(values: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(values)] = True
    return out


_IS_SYMBOL, _IS_SPACE = _table(SYMBOLS), _table(b" \t\n\x0b\x0c\r")

_PLACES = mix(np.array([71, 72], np.uint64)) | np.uint64(1)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of them not for the first time."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, more = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    more[order[1:]] |= same
    more[order[:-1]] |= same
    return more, again


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            data, offsets = block.data, block.offsets
            starts, ends, first = word_bounds(data, offsets)
            salt = mix(np.arange(1, len(offsets), dtype=np.uint64))
            spans = SpanHash(data)

            def total(flags: np.ndarray, bounds: np.ndarray = offsets) -> np.ndarray:
                sums = np.append(0, np.cumsum(flags))
                return sums[bounds[1:]] - sums[bounds[:-1]]

            inside = ~_IS_SPACE[data]
            lines = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
            lines = lines[lines < len(data)]
            line_ends = np.append(lines[1:], len(data))
            text = np.searchsorted(offsets, lines, "right") - 1
            line_ends = line_ends - (data[line_ends - 1] == 10) if len(lines) else line_ends
            words = np.append(0, np.cumsum(inside))
            full = words[line_ends] > words[lines]
            _, again = _repeated(mix(spans(lines, line_ends) + salt[text]) if len(lines) else np.zeros(0, np.uint64))
            again &= full
            dup_lines = np.bincount(text[again], minlength=len(offsets) - 1)

            hashes = spans(starts, ends) if len(starts) else np.zeros(0, np.uint64)
            n = max(0, len(hashes) - 2)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            windows = mix(hashes[:n] + hashes[1: n + 1] * _PLACES[0] + hashes[2: n + 2] * _PLACES[1] + salt[owner[:n]])
            whole = owner[:n] == owner[2: n + 2]
            twice = np.zeros(n, bool)
            twice[whole] = _repeated(windows[whole])[0]
            covered = np.zeros(len(hashes), bool)
            for k in range(3):
                covered[k: k + n] |= twice
            out = [np.diff(first), total(inside & ((data & 0xC0) != 0x80)), total(_IS_SYMBOL[data]), dup_lines, total(covered, first)]
            lines_in = np.bincount(text[full], minlength=len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([
                *[c.slice(block.first, block.last - block.first) for c in batch.select(["id", "grp"]).columns], *[pa.array(x.astype(np.int64)) for x in (*out, lines_in)]],
                names=["id", "grp", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"])


def _solve(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre, inverse covariance and log determinant for each group and start, from sums."""
    d = len(STATISTICS)
    for table in tables:
        out = []
        for row in table.itertuples(index=False):
            centre = np.array(row.sums) / row.n
            spread = CONSISTENT * (np.array(row.products).reshape(d, d) / row.n - np.outer(centre, centre))
            spread += np.diag(np.square(LEAST))
            out.append((row.grp, row.start, centre.tolist(), np.linalg.inv(spread).ravel().tolist(), np.linalg.slogdet(spread)[1]))
        yield pd.DataFrame(out, columns=["grp", "start", "centre", "inverse", "volume"])


def _by_group(rows: DataFrame, models: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` with small rows for each group, without moving a large group to one task where they are few."""
    return rows.join(F.broadcast(models) if models.count() <= MOST_SENT else models, "grp", how)


def _starts(judged: DataFrame) -> DataFrame:
    """The documents of each start, numbered in ``start``; a document may belong to several."""
    quarters = cut_lineage(judged.groupBy("grp").agg(F.count("*").alias("many"), F.array(
        *[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000) for x in STATISTICS]).alias("quarters")))
    middle = F.lit(True)
    for k, x in enumerate(STATISTICS):
        low, median, high = [F.col("quarters")[k][i] for i in range(3)]
        middle = middle & (F.abs(F.col(x) - median) <= high - low + LEAST[k])
    drawn = [F.when(F.pmod(F.xxhash64(F.lit(k), "id", *STATISTICS), "many") < DRAWN, k) for k in range(2, 2 + DRAWS)]
    return _by_group(judged, quarters).withColumn("start", F.explode(F.array_compact(F.array(F.lit(0), F.when(middle, 1), *drawn)))).drop("many", "quarters")


def _distance() -> Column:
    away = [F.col(x) - F.col("centre")[i] for i, x in enumerate(STATISTICS)]
    return sum((away[i] * away[j] * F.col("inverse")[i * len(away) + j] for i in range(len(away)) for j in range(len(away))), F.lit(0.0))


def text_outliers(docs: DataFrame, groups: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics of each text, whether it fails the fixed rules (``base_failed``), and whether it is ``kept``.

    Returns a row for each input row with its id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``distance`` (squared) and the two
    verdicts. A text fails with fewer than 50 words, or if over half of them lie in repeated
    windows of three words. Null texts count as empty, and documents with a null in
    ``groups`` form groups of their own. Groups too small to have a spread get the least one.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(groups).alias("grp"), F.col(text_column).alias("text"))
    kind = dict(rows.dtypes)["id"]
    found = rows.mapInArrow(_statistics, f"id {kind}, grp long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long")
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    found = cut_lineage(found.withColumns({
        "x0": F.log((F.col("word_chars") + 5) / (words + 1)), "x1": F.log1p(20 * F.col("n_symbols") / words),
        "x2": F.sqrt(F.col("n_dup_lines") / lines), "x3": F.sqrt(F.col("n_repeat_words") / words)})
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))

    judged = found.where("not base_failed")
    core = _starts(judged)
    for step in range(STEPS + 1):
        sums = core.groupBy("grp", "start").agg(
            F.count("*").alias("n"), F.array(*[F.sum(x) for x in STATISTICS]).alias("sums"),
            F.array(*[F.sum(F.col(x) * F.col(y)) for x in STATISTICS for y in STATISTICS]).alias("products"))
        models = cut_lineage(sums.mapInPandas(_solve, "grp long, start int, centre array<double>, inverse array<double>, volume double"))
        if step < STEPS:
            near = _by_group(judged, models.drop("volume")).withColumn("distance", _distance())
            edges = cut_lineage(near.groupBy("grp", "start").agg(F.percentile_approx("distance", CORE, 1000).alias("edge")))
            core = _by_group(judged, models.join(edges, ["grp", "start"]).drop("volume")).where(_distance() <= F.col("edge"))
    best = cut_lineage(models.groupBy("grp").agg(F.min(F.struct("volume", "start", "centre", "inverse")).alias("best")).select("grp", "best.centre", "best.inverse"))
    return _by_group(found, best, "left").withColumn("distance", _distance()).select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "distance", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))).alias("kept"))


def checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdicts for every text of ``documents``, judged among those of its language and source."""
    return text_outliers(spark.read.parquet(f"{folder}/documents.parquet"), F.struct("lang", "source"))
