"""Passages of many bytes or words that occur more than once in a corpus, found with suffix arrays.

A window of ``length`` bytes belongs to its anchor, the short gram in it with the
smallest hash. Equal windows have equal anchors, so a stretch of windows that
share an anchor only needs comparing with the stretches of equal anchors elsewhere. Equal
stretches collapse into one before any text moves; those that follow each other, as where
a text says one thing over and over, already do so in the first pass.

Tasks lay the remaining stretches side by side in corpus order and sort their suffixes.
In that order, the nearest smaller position before and after a suffix hold its longest
previous factor; if that factor spans the window, the window is a later copy.

Where passages are measured in words, each word becomes a code, and the same search runs over codes in place of bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.groups import whole_groups
from strata.llm.textblocks import SpanHash, gives_back, text_blocks, utf8, word_bounds
from strata.session import cut_lineage

#: Bytes of an anchor. A longer one leaves fewer anchors to choose from, a shorter one is less distinctive.
ANCHOR = 50
#: Codes in an anchor where words are compared.
ANCHOR_WORDS = 7
#: Bytes of text looked at at once, and of stretches whose suffixes are sorted at once: few enough for a processor's cache.
BLOCK_BYTES, SORTED_BYTES = 1 << 18, 1 << 17
#: With more bytes of different stretches than this, an anchor's windows are counted one by one instead of sorted in one task.
HOT_BYTES = 8 << 20


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done:]) if done < width else values


def _unit(by_words: bool) -> np.dtype:
    """What texts are compared by: codes of words, or bytes."""
    return np.dtype(np.uint32 if by_words else np.uint8)


def word_codes(column: pa.Array) -> pa.Array:
    """Each text as the codes of its words, side by side."""
    codes, sizes = [], [np.zeros(1, np.int64)]
    for block in text_blocks(column, BLOCK_BYTES):
        starts, ends, first = word_bounds(block.data, block.offsets)
        if len(starts):
            codes.append((SpanHash(block.data)(starts, ends) >> np.uint64(32)).astype(np.uint32))
        sizes.append(np.diff(first) * _unit(True).itemsize)
    data = np.concatenate(codes) if codes else np.zeros(0, np.uint32)
    return pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(np.cumsum(np.concatenate(sizes))), pa.py_buffer(data)])


def _stretches(length: int, by_words: bool):
    size, unit = ANCHOR_WORDS if by_words else ANCHOR, _unit(by_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(word_codes(batch.column("text")) if by_words else batch.column("text"), BLOCK_BYTES):
                data, offsets = block.data.view(unit), block.offsets // unit.itemsize
                if len(data) < length:
                    continue
                spans = SpanHash(data)
                grams = spans.every(size)
                ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
                anchor = (_sliding_min(ranked, length - size + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
                inside = np.arange(len(anchor)) + length <= offsets[text + 1]
                turns = np.ones(len(anchor), bool)
                turns[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
                starts = np.flatnonzero(turns & inside)
                ends = np.flatnonzero(np.append(turns[1:] | ~inside[1:], True) & inside) + 1
                stretch = spans(starts, ends + length - 1)
                again = (starts[1:] == ends[:-1]) & (stretch[1:] == stretch[:-1])
                first = np.flatnonzero(np.append(True, ~again)[: len(starts)])
                times = np.diff(np.append(first, len(starts)))
                starts, ends, stretch = starts[first], ends[first], stretch[first]
                rows = pa.array(text[starts] + block.first)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(rows), batch.column("mark").take(rows),
                    pa.array((starts - offsets[text[starts]]).astype(np.int32)), pa.array((ends - starts).astype(np.int32)),
                    pa.array(times.astype(np.int32)), pa.array(grams[anchor[starts]].view(np.int64)), pa.array(stretch.view(np.int64))],
                    names=["id", "mark", "start", "windows", "times", "anchor", "stretch"])
    return run


def _cut(length: int, by_words: bool):
    """The bytes of each wanted stretch; for hot anchors only the hashes of their windows."""
    unit = _unit(by_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(word_codes(batch.column("text")) if by_words else batch.column("text"))
            data, bounds = data.view(unit), bounds // unit.itemsize
            wanted = batch.column("wanted")
            rows = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
            fields = {f.name: x for f, x in zip(wanted.type.value_type, wanted.flatten().flatten())}
            starts = bounds[rows] + fields["start"].to_numpy()
            sizes = fields["windows"].to_numpy() + length - 1
            hot = fields["hot"].to_numpy(zero_copy_only=False)
            for low in range(0, len(rows), 20_000):
                part = slice(low, low + 20_000)
                pieces = [data[s: s + n] for s, n in zip(starts[part].tolist(), sizes[part].tolist())]
                hashes = [SpanHash(p).every(length).view(np.int64) if h else None for p, h in zip(pieces, hot[part].tolist())]
                yield pa.RecordBatch.from_arrays([
                    fields["anchor"][part], fields["stretch"][part], fields["copies"][part], batch.column("id").take(pa.array(rows[part])),
                    fields["start"][part], pa.array([None if h else p.tobytes() for p, h in zip(pieces, hot[part].tolist())], pa.binary()),
                    pa.array(hashes, pa.list_(pa.int64()))], names=["anchor", "stretch", "copies", "id", "start", "bytes", "hashes"])
    return run


def suffix_order(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, as far as ``length`` bytes tell them apart, and for
    each place in that order whether its suffix shares that length with the one before.

    ``data`` holds bytes or codes of words, and ``length`` counts those. Ranks by eight bytes
    are doubled until they cover the length; past the end of the data there are only zeros.
    """
    n, depth = len(data), 8 // data.itemsize
    padded = np.concatenate([data, np.zeros(depth, data.dtype)])
    key = np.zeros(n, np.uint64)
    for k in range(depth):
        key <<= np.uint64(8 * data.itemsize)
        key |= padded[k: k + n]
    while True:
        order = np.argsort(key)
        key = key[order]
        fresh = np.ones(n, bool)
        np.not_equal(key[1:], key[:-1], out=fresh[1:])
        if depth >= length:
            return order, ~fresh
        rank = np.zeros(n + length, np.uint32)
        rank[order] = np.cumsum(fresh, dtype=np.uint32)
        step = min(depth, length - depth)
        key[:] = rank[:n]
        key <<= np.uint64(32)
        key |= rank[step: step + n]
        depth += step


def copies_in(data: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which positions marked in ``begins`` start a window that also starts earlier, and which one that starts later.

    Suffixes that share the whole window are neighbours in suffix order. Among them, the
    smallest position has no smaller one on either side, and so no previous factor
    of that length; the largest has no later copy.
    """
    order, joined = suffix_order(data, length)
    run = np.cumsum(~joined)
    chosen = begins[order]
    order, run = order[chosen], run[chosen]
    earlier, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    if len(order):
        starts = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
        sizes = np.diff(np.append(starts, len(run)))
        earlier[order] = order > np.repeat(np.minimum.reduceat(order, starts), sizes)
        later[order] = order < np.repeat(np.maximum.reduceat(order, starts), sizes)
    return earlier, later


def _runs(flags: np.ndarray) -> list[int]:
    """Starts and ends of the runs of true values, in turn."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]]))).tolist()


def _compare(length: int, by_words: bool):
    unit = _unit(by_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "anchor"):
            pieces = table.column("bytes").to_pylist()
            at = np.append(0, np.cumsum([len(p) // unit.itemsize for p in pieces]))
            first = 0
            while first < len(bounds) - 1:
                last = max(first + 1, int(np.searchsorted(at[bounds], at[bounds[first]] + SORTED_BYTES // unit.itemsize, "right")) - 1)
                low, high = int(bounds[first]), int(bounds[last])
                data = np.frombuffer(b"".join(pieces[low:high]), unit)
                starts, ends = at[low:high] - at[low], at[low + 1: high + 1] - at[low] - length + 1
                steps = np.zeros(len(data) + 1, np.int8)
                steps[starts] += 1
                steps[ends] -= 1
                earlier, later = copies_in(data, np.cumsum(steps[:-1], dtype=np.int8).astype(bool), length)
                both = earlier | later
                part = table.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([
                    part.column("anchor").combine_chunks(), part.column("stretch").combine_chunks(),
                    pa.array([_runs(earlier[s:e]) for s, e in zip(starts, ends)], pa.list_(pa.int32())),
                    pa.array([_runs(both[s:e]) for s, e in zip(starts, ends)], pa.list_(pa.int32()))],
                    names=["anchor", "stretch", "earlier", "other"])
                first = last
    return run


def _bytes_of_words(gone: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Which bytes of a text go with the words that are gone; the space after a word goes with it."""
    return np.repeat(np.append(False, gone), np.diff(np.concatenate([[0], starts, [size]])))


def _remove(length: int, by_words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            rest, removed, spans, digests = [], [], [], []
            others = [k for k, name in enumerate(batch.schema.names) if name not in ("text", "runs")]
            for at, end, runs in zip(bounds[:-1].tolist(), bounds[1:].tolist(), batch.column("runs").to_pylist()):
                if not runs:
                    keep = data[at:end].tobytes()
                    rest.append(keep.decode("utf-8", "ignore"))
                    removed.append(0)
                    spans.append(0)
                    digests.append(hashlib.sha256(keep).hexdigest())
                    continue
                starts = word_bounds(data[at:end], np.array([0, end - at]))[0] if by_words else None
                steps = np.zeros((end - at if starts is None else len(starts)) + 1, np.int32)
                for found in runs:
                    pairs = np.array(found["gone"], np.int64) + found["start"]
                    np.add.at(steps, pairs[::2], 1)
                    np.subtract.at(steps, pairs[1::2] + length - 1, 1)
                gone = np.cumsum(steps[:-1]) > 0
                if starts is not None:
                    gone = _bytes_of_words(gone, starts, end - at)
                keep = data[at:end][~gone].tobytes()
                rest.append(keep.decode("utf-8", "ignore"))
                removed.append(int(gone.sum()))
                spans.append(len(_runs(gone)) // 2)
                digests.append(hashlib.sha256(keep).hexdigest())
            yield pa.RecordBatch.from_arrays([
                *[batch.column(k) for k in others], pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                pa.array(digests, pa.string()), pa.array(rest, pa.string())],
                names=[*[batch.schema.names[k] for k in others], "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])
    return run


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True,
                   id_column: str = "doc_id", text_column: str = "text", by_words: bool = False) -> DataFrame:
    """Cut out of each text the bytes that lie in a string of ``length`` bytes with another copy in the corpus.

    With ``by_words``, ``length`` counts words, whatever space is between them.
    With ``keep_first`` only later copies go: the first one, by id and then by
    position, stays. Otherwise all copies go. Copies in the same text count, overlapping
    ones too, and all are judged on the input. Returns a row for each input row:
    ``row`` (its other columns), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` of the remaining bytes, and ``text``, what they spell; parts of characters that
    were cut in two are dropped from it. A null text counts as empty. Rows that repeat both id
    and text count as copies of each other, and of two such rows neither is the later one.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column])
    texts = docs.select(others.alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).withColumn("mark", F.xxhash64("id", "text"))
    found = cut_lineage(texts.mapInArrow(gives_back(_stretches(length, by_words)), "id long, mark long, start int, windows int, times int, anchor long, stretch long"))

    kinds = found.groupBy("anchor", "stretch").agg(F.sum("times").alias("copies"), F.min(F.struct("id", "mark", "start", "windows")).alias("first"))
    kinds = cut_lineage(kinds.join(kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("all"),
                                                                      (F.sum(F.col("first.windows") + F.lit(length - 1)) * _unit(by_words).itemsize).alias("size")).where("all > 1"), "anchor")
                        .select("anchor", "stretch", "copies", "first", "kinds", "size"))

    wanted = kinds.where("kinds > 1").select(F.col("first.mark").alias("mark"), F.struct(
        "anchor", "stretch", "copies", "first.start", "first.windows", (F.col("size") > HOT_BYTES).alias("hot")).alias("w"))
    pieces = texts.join(wanted.groupBy("mark").agg(F.collect_list("w").alias("wanted")), "mark").mapInArrow(
        gives_back(_cut(length, by_words)), "anchor long, stretch long, copies long, id long, start int, bytes binary, hashes array<long>")
    sorted_ = (pieces.where("bytes is not null").select("anchor", "stretch", "id", "start", "bytes")
               .repartition("anchor").sortWithinPartitions("anchor", "id", "start")
               .mapInArrow(gives_back(_compare(length, by_words)), "anchor long, stretch long, earlier array<int>, other array<int>"))
    results = sorted_.union(_count_windows(pieces.where("hashes is not null")))

    end = F.col("windows") * F.col("times")
    whole = F.array(F.lit(0), end)
    runs = found.join(kinds.join(results, ["anchor", "stretch"], "left"), ["anchor", "stretch"])
    is_first = (F.col("first.mark") == F.col("mark")) & (F.col("first.start") == F.col("start"))
    nothing = F.array().cast("array<int>")
    next_ones = F.when(F.col("times") > 1, F.array("windows", end)).otherwise(nothing)
    gone = (F.when(is_first, F.concat(F.coalesce("earlier", nothing), next_ones)).otherwise(whole) if keep_first
            else F.when(F.col("copies") > 1, whole).otherwise(F.coalesce("other", nothing)))
    runs = runs.select("mark", "start", gone.alias("gone")).where(F.size("gone") > 0).distinct()
    runs = runs.groupBy("mark").agg(F.collect_list(F.struct("start", "gone")).alias("runs"))
    out = texts.select("row").schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        out = out.add(name, "long")
    return texts.join(runs, "mark", "left").select("row", "text", "runs").mapInArrow(gives_back(_remove(length, by_words)), out.add("kept_sha256", "string").add("text", "string"))


def _has_few_words(words: int, length: int):
    """Whether each text has a string of ``length`` bytes with fewer than so many whole words."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            flags = [np.zeros(0, bool)]
            for block in text_blocks(column, BLOCK_BYTES):
                starts, ends, first = word_bounds(block.data, block.offsets)
                # The longest such strings start at a text's start or just inside a word, and end just inside a later one or at the text's end.
                lows, highs = np.insert(starts + 1, first[:-1], block.offsets[:-1]), np.insert(ends - 1, first[1:], block.offsets[1:])
                own = first + np.arange(len(first))
                last = np.minimum(np.arange(len(lows)) + words - 1, np.repeat(own[1:] - 1, np.diff(own)))
                flags.append(np.logical_or.reduceat(highs[last] - lows >= length, own[:-1]))
            yield pa.array(np.concatenate(flags), pa.bool_())
    return run


def without_passages(docs: DataFrame, words: int, length: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without passages of ``words`` words, or of ``length`` bytes, that an earlier one, or the same one, already has.

    Passages of so many bytes but fewer words are rare in prose, and common where words are long
    or not set apart by spaces. Only texts that have room for one are searched by bytes.
    """
    def cut(part: DataFrame, size: int, by_words: bool) -> DataFrame:
        left = remove_repeats(part, size, True, id_column, text_column, by_words)
        return left.select(*[(F.col("text") if c == text_column else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])

    has_few_words = F.arrow_udf(gives_back(_has_few_words(words, length)), "boolean")
    flagged = docs.withColumn("_few", has_few_words(text_column))
    by_bytes = cut_lineage(cut(flagged.where("_few").drop("_few"), length, False))
    return cut(flagged.where("not _few").drop("_few").union(by_bytes), words, True)


def _count_windows(pieces: DataFrame) -> DataFrame:
    """The same answer for anchors with very many stretches, from counts of their windows' hashes."""
    windows = pieces.select("anchor", "stretch", "copies", "id", "start", F.posexplode("hashes").alias("at", "window"))
    place = F.struct("id", (F.col("start") + F.col("at")).alias("position"), "stretch")
    totals = windows.groupBy("window").agg(F.sum("copies").alias("all"), F.count("*").alias("rows"), F.min(place).alias("least"))
    single = lambda flag: F.flatten(F.sort_array(F.collect_list(F.when(flag, F.array(F.col("at"), F.col("at") + 1)))))
    return windows.join(totals, "window").groupBy("anchor", "stretch").agg(
        single(F.col("least") < place).alias("earlier"), single(F.col("all") > 1).alias("other"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text of ``documents`` once all strings of 400 bytes with another copy are gone."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, 400, keep_first=False).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
