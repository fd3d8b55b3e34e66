"""Keep documents that resemble a target set, by importance resampling.

Two generative models, bags of hashed words and word pairs, describe the target text and all
text. A document's importance is the ratio of its probabilities under the two. A second ratio, of
the target to all labelled text, finds the words that mark unwanted documents, such as insults. They are
few in a document, so they count on top of the first ratio. Gumbel noise turns the importances into a
sample without replacement: the documents with the largest sums of log importance and noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.textblocks import SpanHash, gives_back, mix, text_blocks, word_bounds
from strata.llm.totals import vector_total

BUCKETS = 1 << 17
#: Occurrences that each feature is taken to have had as expected, on top of those counted.
PRIOR = 20.0
#: Log ratios up to this size are taken as 0, and others as so much smaller. A feature that only one unlabelled document has
#: says nothing against it.
WEAK = 0.1
#: Features that a document's log importance is scaled to, so that long ones aren't judged by their length, and
#: neutral features that are added to each, so that a few odd words don't condemn a short one.
SCALED_TO, NEUTRAL = 200.0, 20.0
#: The same prior and scaling for words that mark unwanted documents: those e times rarer in the target than in labelled text.
MARK_PRIOR, MARKS_SCALED_TO, MARKS_NEUTRAL = 5.0, 2000.0, 200.0
#: Share of the labelled target documents that may fall below the cut.
LOST = 0.002
#: Most labelled documents that the target model is fitted to. Where there are more, a seeded draw decides.
#: Their ids, 8 bytes each, are sent to all tasks, so that no text moves to find them.
MOST_LABELLED = 1_000_000


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for block in text_blocks(column):
        starts, ends, first = word_bounds(block.data, block.offsets)
        words = SpanHash(block.data)(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        pairs = mix(words + np.roll(words, 1) * np.uint64(0x9E3779B97F4A7C15))
        pairs[first[:-1][np.diff(first) > 0]] = words[first[:-1][np.diff(first) > 0]]  # a text's first word has none before it
        both = np.stack([words, pairs], 1).ravel() >> np.uint64(64 - 17)
        yield block.first, both.astype(np.int64), 2 * first


def _counts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, features, _ in _features(batch.column("text")):
        yield np.bincount(features, minlength=BUCKETS)


def _labelled_counts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Counts in target documents, then those in unwanted ones."""
    unwanted = ~batch.column("wanted").to_numpy(zero_copy_only=False).astype(bool)
    for first, features, bounds in _features(batch.column("text")):
        half = np.repeat(unwanted[first: first + len(bounds) - 1], np.diff(bounds))
        yield np.bincount(features + BUCKETS * half, minlength=2 * BUCKETS)


def _log_ratio(wanted: np.ndarray, every: np.ndarray, prior: float) -> np.ndarray:
    expected = every * (wanted.sum() / max(1.0, every.sum()))
    return np.log((wanted + prior) / (expected + prior)).astype(np.float32)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(values, dtype=np.float64))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _score(ratio: np.ndarray, marks: np.ndarray, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, features, bounds in _features(batch.column(text_column)):
                many = np.diff(bounds)
                likeness = SCALED_TO * _sums(ratio[features], bounds) / (many + NEUTRAL)
                marked = MARKS_SCALED_TO * _sums(marks[features[::2]], bounds // 2) / (many + MARKS_NEUTRAL)
                out[first: first + len(many)] = likeness + marked
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out)], names=[*batch.schema.names, "_importance"])
    return run


def resample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 5) -> DataFrame:
    """Add ``importance`` (log, scaled), ``draw`` (with noise) and ``kept`` to each document.

    ``labels`` has the ids of labelled documents, then whether each is of the kind wanted, the target (null: not
    labelled; with labels that disagree, it isn't). The size of the sample follows from the target:
    as many documents as reach the draw that all but ``LOST`` of its documents reach. Without
    any, all are kept. Texts that are null or have no words
    are neutral, at 0. The noise depends on the id, the text and the seed only, so repeated rows
    share a fate. Columns with one of the three names are replaced.
    """
    docs = docs.drop("importance", "draw", "kept")
    text = docs.select(F.col(text_column).alias("text"))
    names = labels.toDF(id_column, "_wanted").groupBy(id_column).agg(F.min("_wanted").alias("_wanted")).where(F.col("_wanted").isNotNull())
    if (many := names.count()) > MOST_LABELLED:
        names = names.where(F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(1 << 30)) < int(MOST_LABELLED / many * (1 << 30)))
    names = F.broadcast(names)
    labelled = docs.select(id_column, F.col(text_column).alias("text")).join(names, id_column).select("text", F.col("_wanted").alias("wanted"))

    wanted, unwanted = vector_total(labelled, 2 * BUCKETS, _labelled_counts).reshape(2, BUCKETS)
    ratio = _log_ratio(wanted, vector_total(text, BUCKETS, _counts), PRIOR)
    ratio -= np.clip(ratio, -WEAK, WEAK)
    marks = np.minimum(_log_ratio(wanted, wanted + unwanted, MARK_PRIOR) + 1, 0)

    scored = docs.mapInArrow(gives_back(_score(ratio, marks, text_column)), docs.withColumn("_importance", F.lit(0.0)).schema).withColumnRenamed("_importance", "importance")
    scored = scored.withColumn("draw", F.col("importance") + _gumbel(F.xxhash64(F.lit(seed), id_column, text_column)))
    judged = scored.select(id_column, "draw").join(names.where("_wanted"), id_column, "left_semi")
    cut = judged.agg(F.percentile_approx("draw", LOST, 100_000)).first()[0]
    return scored.withColumn("kept", F.lit(True) if cut is None else F.col("draw") >= cut)


def _gumbel(draw: Column) -> Column:
    uniform = (F.pmod(draw, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that people have labelled, and whether they found them good and harmless."""
    return spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality = 1 and toxic = 0")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The importance of every document for a corpus like the labelled clean documents, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return resample(docs, clean_labels(spark, folder)).drop("text")
