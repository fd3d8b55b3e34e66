"""Score texts with a maximum-entropy language model.

A word's probability has three factors: that of its class given the words before it, that of its part of
the class given the class and the words before it, and that of the word within the part. Classes go by how words end, which tells
languages and word kinds apart; parts by a hash. The first two factors are log-linear. Their features are
the word before (a bigram), the one before that (a skip), both together (a trigram) and what is known without words, each hashed into
a table that grows with the corpus. A feature speaks for each class by how much oftener than usual the two meet,
and the more weight it has, the better it predicts words that it hasn't seen yet. Weights are trained by
gradient updates, each summed over partitions; together they take in all text once. Within a part, words follow their counts.

Counts of words never gather in one place. Texts are dealt into blocks, each block asks for the
counts of the words it holds, and is scored with those alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.textblocks import SpanHash, lower_ascii, mix, text_blocks, word_bounds
from strata.llm.totals import vector_total

#: Classes of words; one more stands for the start and the end of a text. Each class has so many parts.
CLASSES, PARTS = 64, 32
ALL = CLASSES + 1
#: Kinds of features of each factor.
KINDS = 4
#: A kind of feature has a row for about so many bytes of text, but at least and at most 2 to the power of these for parts, and an
#: eighth as many for classes. The most bounds what is sent to the tasks: 21 MB.
BYTES_PER_ROW, LEAST_BITS, MOST_BITS = 1000, 12, 15
#: Features seen about equally often share a weight: so many groups for each kind, each four times as frequent as the one before.
GROUPS = 8
#: Occurrences that a feature is taken to have had as usual, on top of those counted.
USUAL = 2.0
#: Updates of the weights. Each training text takes part in one of them.
UPDATES = 4
#: Occurrences that each word of a part, and an unknown one, has on top of those counted.
EXTRA = 0.4
#: Bytes of text in a block, and at least in a task that counts features.
BLOCK, COUNTED = 12_000_000, 48_000_000
END = np.uint64(0x5D1F7A3C9B2E8461)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 2048


class Tokens(NamedTuple):
    """The words of some texts, each text with one end: their hashes, classes and parts, and where texts start in them."""

    first: int
    words: np.ndarray
    classes: np.ndarray
    parts: np.ndarray
    bounds: np.ndarray


def _tokens(column: pa.Array) -> Iterator[Tokens]:
    for block in text_blocks(column):
        data = lower_ascii(block.data)
        starts, ends, first = word_bounds(data, block.offsets)
        words = SpanHash(data)(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        last = data[ends - 1].astype(np.uint64) * np.uint64(257) + data[np.maximum(ends - 2, starts)] if len(starts) else words
        classes = (mix(last + np.uint64(1)) % np.uint64(CLASSES)).astype(np.int64)
        parts = ((words >> np.uint64(40)) % np.uint64(PARTS)).astype(np.int64)
        yield Tokens(block.first, np.insert(words, first[1:], END), np.insert(classes, first[1:], CLASSES),
                     np.insert(parts, first[1:], 0), first + np.arange(len(first)))


def _features(tokens: Tokens, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The table rows of each token's features, for its class and for its part: one column for each kind."""
    def earlier(values: np.ndarray, end, steps: int) -> np.ndarray:
        out = np.concatenate([np.full(steps, end, values.dtype), values[:-steps]])[: len(values)]  # the end of a text is the start of the next
        out[tokens.bounds[:-1]] = end
        return out

    def rows(kind: int, key: np.ndarray, bits: int) -> np.ndarray:
        return (mix(key * _ODD + np.uint64(kind + 1)) >> np.uint64(64 - bits)).astype(np.int64) + (kind << bits)

    before, skip = earlier(tokens.words, END, 1), earlier(tokens.words, END, 2)
    both = before * _ODD + skip
    classes = (earlier(tokens.classes, CLASSES, 1) * ALL + earlier(tokens.classes, CLASSES, 2)).astype(np.uint64)
    own = mix(tokens.classes.astype(np.uint64) + np.uint64(1))
    return (np.stack([rows(k, key, bits - 3) for k, key in enumerate((before, skip, both, classes))], 1),
            np.stack([rows(k, key, bits) for k, key in enumerate((before + own, skip + own, both + own, own))], 1))


def _shapes(bits: int) -> tuple[tuple[int, int], tuple[int, int]]:
    return (KINDS << (bits - 3), ALL), (KINDS << bits, PARTS)


def _factors(tokens: Tokens, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For both factors: features, and the class or part found. The end of a text has a class of its own, without parts."""
    for_class, for_part = _features(tokens, bits)
    word = tokens.classes != CLASSES
    return [(for_class, tokens.classes), (for_part[word], tokens.parts[word])]


class Factor:
    """A log-linear choice among classes, from the counts of each class (columns) with each feature (rows)."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.float32)
        seen = counts[: len(counts) // KINDS].sum(0) + 0.5  # each kind counts every token once
        self.usual = (seen / seen.sum()).astype(np.float32)
        often = self.counts.sum(1)
        self.group = np.minimum(np.log2(often + 1).astype(np.int64) // 2, GROUPS - 1) + GROUPS * (np.arange(len(counts)) * KINDS // len(counts))
        self.speaks = np.log((self.counts + USUAL * self.usual) / (self.usual * (often + USUAL)[:, None]))

    def gradient(self, weights: np.ndarray, features: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Gradient and curvature of the log probability of what was ``found``, where no token counts as evidence for itself."""
        size = KINDS * GROUPS
        slope, curve = np.zeros(size), np.zeros(size * size)
        for at in range(0, len(found), _CHUNK):
            rows, here = features[at: at + _CHUNK], found[at: at + _CHUNK]
            each, usual, spoken = np.arange(len(here)), USUAL * self.usual[here], []
            groups, odds = self.group[rows], np.zeros((len(here), len(self.usual)), np.float32)
            for k in range(KINDS):
                spoken.append(np.take(self.speaks, rows[:, k], axis=0))
                n = self.counts[rows[:, k], here]
                spoken[k][each, here] += np.log((np.maximum(n - 1, 0) + usual) / (n + usual))
                odds += spoken[k] * weights[groups[:, k], None].astype(np.float32)
            np.exp(odds, out=odds)
            odds *= self.usual
            odds /= odds.sum(1, keepdims=True)
            mean = [np.einsum("nc,nc->n", s, odds) for s in spoken]
            for k in range(KINDS):
                slope += np.bincount(groups[:, k], spoken[k][each, here] - mean[k], size)
                expected = spoken[k] * odds
                for m in range(k, KINDS):
                    spread = np.einsum("nc,nc->n", expected, spoken[m]) - mean[k] * mean[m]
                    for one, other in {(k, m), (m, k)}:
                        curve += np.bincount(groups[:, one] * size + groups[:, other], spread, size * size)
        return np.concatenate([slope, curve])

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """What each feature adds to the log odds of the classes; the first kind brings the usual odds. In half precision, as it is sent to all tasks."""
        adds = self.speaks * weights[self.group][:, None]
        adds[: len(adds) // KINDS] += np.log(self.usual)
        return adds.astype(np.float16)


def log10_found(adds: np.ndarray, features: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Log10 probabilities of the classes ``found``, each given a row of ``features``."""
    out = np.zeros(len(found))
    odds, more = np.empty((2, _CHUNK, adds.shape[1]), adds.dtype)
    each = np.arange(_CHUNK)
    for at in range(0, len(found), _CHUNK):
        rows, here = features[at: at + _CHUNK], found[at: at + _CHUNK]
        n = len(here)
        np.take(adds, rows[:, 0], axis=0, out=odds[:n], mode="clip")
        for k in range(1, KINDS):
            odds[:n] += np.take(adds, rows[:, k], axis=0, out=more[:n], mode="clip")
        own = odds[each[:n], here]
        # No weight is above 1, so the odds stay far within what single precision holds.
        out[at: at + n] = own - np.log(np.exp(odds[:n], out=more[:n]).sum(1))
    return out / np.log(10)


def train_factors(texts: DataFrame, size: int) -> tuple[int, list[np.ndarray]]:
    """Count the features of all texts, about ``size`` bytes in the column ``text``, and fit their weights. Returns the table's bits and both factors."""
    bits = min(MOST_BITS, max(LEAST_BITS, int(size // BYTES_PER_ROW).bit_length()))
    shapes = _shapes(bits)
    cells = [rows * columns for rows, columns in shapes]

    def count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for tokens in _tokens(batch.column("text")):
            yield np.concatenate([np.bincount((features * columns + found[:, None]).ravel(), minlength=rows * columns)
                                  for (features, found), (rows, columns) in zip(_factors(tokens, bits), shapes)])

    counts = vector_total(texts.select("text").coalesce(int(size // COUNTED) + 1), sum(cells), count).astype(np.float32)
    tables = [part.reshape(shape) for part, shape in zip(np.split(counts, cells[:1]), shapes)]
    sent = texts.sparkSession.sparkContext.broadcast(tables)
    turn = F.pmod(F.xxhash64(F.lit(3), "text"), F.lit(UPDATES))
    length = KINDS * GROUPS * (KINDS * GROUPS + 1)
    weights = np.full((2, KINDS * GROUPS), 1 / KINDS)
    for update in range(UPDATES):
        now, held = weights.copy(), []

        def gradients(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            if not held:
                held.extend(Factor(table) for table in sent.value)
            for tokens in _tokens(batch.column("text")):
                yield np.concatenate([factor.gradient(w, *given) for factor, w, given in zip(held, now, _factors(tokens, bits))])

        for k, total in enumerate(vector_total(texts.where(turn == update).select("text"), 2 * length, gradients).reshape(2, length)):
            slope, curve = total[: KINDS * GROUPS], total[KINDS * GROUPS:].reshape(KINDS * GROUPS, -1)
            # The curvature gives each weight a step of its own size; the constant keeps rare groups where they are.
            weights[k] = np.clip(weights[k] + np.linalg.solve(curve + 5 * np.eye(len(slope)), slope), 0, 1)
    sent.destroy()
    return bits, [Factor(table).weighted(w) for table, w in zip(tables, weights)]


def _block_words(train_only: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, held = batch.column("block").to_numpy(), batch.column("held_out").to_numpy(zero_copy_only=False)
            for block in np.unique(blocks).tolist():
                rows = np.flatnonzero(blocks == block)
                found, kinds, counts = [], [], []
                for first, words, classes, parts, bounds in _tokens(batch.column("text").take(pa.array(rows))):
                    learn = np.repeat(~held[rows[first: first + len(bounds) - 1]], np.diff(bounds))
                    distinct, at, which = np.unique(words, return_index=True, return_inverse=True)
                    found.append(distinct)
                    kinds.append((classes * PARTS + parts)[at])
                    counts.append(np.bincount(which, learn, len(distinct)).astype(np.int64))
                words, counts, kinds = np.concatenate(found), np.concatenate(counts), np.concatenate(kinds)
                keep = counts > 0 if train_only else slice(None)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(words), block)[keep]), pa.array(words.view(np.int64)[keep]), pa.array(kinds[keep].astype(np.int32)), pa.array(counts[keep])],
                    names=["block", "word", "kind", "n"])
    return run


def _score(model, bits: int, sizes: np.ndarray, forms: np.ndarray):
    within = np.log10(sizes + EXTRA * (forms + 1)).astype(np.float64)
    log_all = np.log10(sizes.sum() + forms.sum() + 1)
    factors: list = []

    def run(texts: pa.Table, counts: pa.Table) -> pa.Table:
        known, times = counts.column("word").to_numpy().view(np.uint64), counts.column("total").to_numpy()
        order = np.argsort(known)
        known, times = np.append(known[order], np.uint64(2 ** 64 - 1)), np.append(times[order], 0)
        if not factors:
            factors.extend(adds.astype(np.float32) for adds in model.value)
        out: list[list] = [[], [], [], []]
        for tokens in _tokens(texts.column("text")):
            distinct, which = np.unique(tokens.words, return_inverse=True)
            at = np.searchsorted(known, distinct)
            n = np.where(known[at] == distinct, times[at], 0)[which]
            base = np.log10(n + 1.0) - log_all
            by_class, by_part = [log10_found(factor, *given) for factor, given in zip(factors, _factors(tokens, bits))]
            word = tokens.classes != CLASSES  # the end of a text is the only member of its class
            by_class[word] += by_part + np.log10(n[word] + EXTRA) - within[(tokens.classes * PARTS + tokens.parts)[word]]
            for k, values in enumerate((np.ones(len(n)), n > 0, base, by_class)):
                out[k].append(np.add.reduceat(values.astype(float), tokens.bounds[:-1]))
        columns = [np.concatenate(x) if x else np.zeros(0) for x in out]
        return pa.table([texts.column("id"), texts.column("held_out"), *[pa.array(x.astype(np.int64)) for x in columns[:2]], *map(pa.array, columns[2:])],
                        names=["id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Train on all documents that aren't ``held_out`` and score every one.

    Returns a row for each input row: its id, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (seen in training), ``train_tokens``, and the log10 probabilities ``base_score``, by counts of
    single words with one added to each, and ``score``, by the model. A null text counts as empty, and a null
    ``held_out`` as false. With nothing to train on, all words are unknown. Repeated rows count each time.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // BLOCK) + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))
    asked = "block long, word long, kind int, n long"

    totals = (rows.where("not held_out").mapInArrow(_block_words(True), asked).groupBy("word").agg(F.sum("n").alias("n"), F.min("kind").alias("kind"))
              .groupBy("kind").agg(F.sum("n"), F.count("*")).collect())
    sizes, forms = np.zeros(ALL * PARTS), np.zeros(ALL * PARTS)
    for kind, n, distinct in totals:
        sizes[kind], forms[kind] = n, distinct
    bits, factors = train_factors(rows.where("not held_out"), size)
    model = docs.sparkSession.sparkContext.broadcast(factors)

    texts = rows.repartition(parts, "block")
    words = texts.mapInArrow(_block_words(False), asked).groupBy("block", "word").agg(F.sum("n").alias("n"))
    words = words.withColumn("total", F.sum("n").over(Window.partitionBy("word"))).where("total > 0").select("block", "word", "total").repartition(parts, "block")
    scored = texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        _score(model, bits, sizes, forms), f"id {dict(rows.dtypes)['id']}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(int(sizes.sum())).cast("long")).withColumnRenamed("id", id_column)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every text of ``documents``; about one in seven, by a checksum of its id, is kept out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
