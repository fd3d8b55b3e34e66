"""Pack the tokens of whole documents into sequences of a fixed length, in order.

Each task packs the documents of its partition as they come, so nothing is shuffled.
Windows over the stream of tokens may end anywhere, at a cost: nothing at the end of a
document, a little at the end of a sentence, more in between. Dynamic programming
finds the cuts with the least padding and cost, and a monotone queue holds the
starts still within reach, so that each possible cut is looked at once.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.textblocks import SpanHash, gives_back, lower_ascii, text_blocks, word_bounds

WINDOW, END = 4096, 2
#: What a cut costs, in tokens of padding: at the end of a sentence, and of any other word.
SENTENCE_CUT, WORD_CUT = 6, 24
#: A stretch of this many tokens without a sentence's end may also be cut at its words.
LONG_SENTENCE = 96
#: Word forms a worker remembers; it then starts afresh.
REMEMBERED = 1_000_000
#: Word forms tokenized in one call, and those joined into one text.
FORMS_AT_ONCE, FORMS_PER_TEXT = 10_000, 200
#: Forms of letters only, ASCII or Latin-1: the tokenizer never splits them before it merges, so each ends with an end-of-word token.
PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")

_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?#$%&*")] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[list(range(65, 91)) + list(range(97, 123))] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True


class WordTokenizer:
    """A tokenizer whose vocabulary never crosses white space, run once for each distinct word form."""

    def __init__(self, path: str):
        self._path, self._tokenizer = path, None
        vocabulary = self._loaded().get_vocab(with_added_tokens=True)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _loaded(self):
        if self._tokenizer is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer
            self._tokenizer = Tokenizer.from_file(self._path)
        return self._tokenizer

    def rest(self) -> None:
        """Keep what is known of word forms, but not the tokenizer itself until the next unknown one."""
        self._tokenizer = None

    def _forget(self) -> None:
        #: Hashes of the known forms in order, and for each where its ids begin in ``_ids`` and how many there are.
        self._keys, self._begins, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._ids, self._filled = np.zeros(1 << 16, np.int32), 0

    def _encode(self, forms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some forms one after the other, and how many each has."""
        texts = [form.decode("utf-8", "replace") for form in forms]
        encoded = [e.ids for e in self._loaded().encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for e in encoded for i in e], np.int32), np.array([len(e) for e in encoded], np.int32)

    def _encode_plain(self, forms: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for plain forms, many at a time."""
        texts = [b" ".join(forms[k: k + FORMS_PER_TEXT]).decode() for k in range(0, len(forms), FORMS_PER_TEXT)]
        ids = np.array([i for e in self._loaded().encode_batch_fast(texts, add_special_tokens=False) for i in e.ids], np.int32)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (ids, np.diff(ends, prepend=0).astype(np.int32)) if len(ends) == len(forms) else self._encode(forms)

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        sizes, begins = np.zeros(len(keys), np.int32), np.zeros(len(keys), np.int64)
        filled = self._filled
        for low in range(0, len(keys), FORMS_AT_ONCE):
            part = slice(low, low + FORMS_AT_ONCE)
            forms = [data[s:e].tobytes() for s, e in zip(starts[part].tolist(), ends[part].tolist())]
            plain = np.array([PLAIN.fullmatch(form) is not None for form in forms])
            for chosen, encode in ((plain, self._encode_plain), (~plain, self._encode)):
                at = np.flatnonzero(chosen)
                ids, own = encode([forms[k] for k in at.tolist()])
                last = filled + len(ids)
                while len(self._ids) < last:
                    self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
                self._ids[filled:last] = ids
                sizes[low + at] = own
                begins[low + at] = filled + np.cumsum(own) - own
                filled = last
        at = np.searchsorted(self._keys, keys)
        self._begins = np.insert(self._begins, at, begins)
        self._sizes = np.insert(self._sizes, at, sizes)
        self._keys = np.insert(self._keys, at, keys)
        self._filled = filled

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a block of texts, where each text starts in them, and after which ids a word form and a sentence ends.

        Letters are folded and closing marks split off first, as the tokenizer would do
        itself; a block that may hold its special tokens is left as it is.
        """
        starts, ends, _ = word_bounds(data, offsets)
        if b"<|" not in data.tobytes():
            data = lower_ascii(data)
            turn = np.flatnonzero(_MARKS[data[1:]] & _LETTERS[data[:-1]]) + 1
            turn = turn[~np.isin(turn, offsets)]
            starts, ends = np.sort(np.concatenate([starts, turn])), np.sort(np.concatenate([ends, turn]))
        if not len(starts):
            none = np.zeros(0, np.int64)
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64), none, none
        distinct, first, form = np.unique(SpanHash(data)(starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) > REMEMBERED:
            self._forget()
        places = np.searchsorted(self._keys, distinct)
        known = np.append(self._keys, np.uint64(0))[places] == distinct
        known &= places < len(self._keys)
        if len(new := np.flatnonzero(~known)):
            self._learn(distinct[new], data, starts[first[new]], ends[first[new]])
            places = np.searchsorted(self._keys, distinct)
        begin, size = self._begins[places][form], self._sizes[places][form]
        done = np.cumsum(size)
        ids = self._ids[np.arange(done[-1]) + np.repeat(begin - done + size, size)]
        return ids, np.append(0, done)[np.searchsorted(starts, offsets)], done, done[_STOPS[data[ends - 1]]]


def cut_windows(cuts: np.ndarray, costs: np.ndarray, window: int) -> list[int]:
    """Choose among sorted positions those that end windows: from 0 to the last, with the least padding and costs.

    No gap between neighbouring positions may exceed the window.
    """
    best, back = [0.0], [0]
    queue = deque([(0.0, 0, 0)])  # (cost up to a start plus its position, position, index), costs rising
    for k, (at, cost) in enumerate(zip(cuts.tolist(), costs.tolist()), 1):
        while queue[0][1] < at - window:
            queue.popleft()
        value, _, start = queue[0]
        value += cost + window - at
        best.append(value)
        back.append(start)
        value += at
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, at, k))
    chosen, k = [], len(cuts)
    while k:
        chosen.append(int(cuts[k - 1]))
        k = back[k]
    return chosen[::-1]


def _possible_cuts(word_ends: np.ndarray, stops: np.ndarray, doc_ends: np.ndarray, total: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    cuts = np.unique(np.concatenate([stops, doc_ends]))
    gaps = np.diff(np.append(0, cuts))
    long_ = np.flatnonzero(gaps > LONG_SENTENCE)
    if len(long_):
        every = [np.arange(cuts[k] - gaps[k] + LONG_SENTENCE // 8, cuts[k], LONG_SENTENCE // 8) for k in long_.tolist()]
        near = np.searchsorted(word_ends, np.concatenate(every))
        cuts = np.union1d(cuts, word_ends[near[near < len(word_ends)]])
        gaps = np.diff(np.append(0, cuts))
        wide = np.flatnonzero(gaps > window)
        if len(wide):  # one word of more tokens than a window holds
            cuts = np.union1d(cuts, np.concatenate([np.arange(cuts[k] - gaps[k] + window, cuts[k], window) for k in wide.tolist()]))
    costs = np.full(len(cuts), float(WORD_CUT))
    costs[np.isin(cuts, stops, assume_unique=False)] = SENTENCE_CUT
    costs[np.isin(cuts, doc_ends)] = 0
    return cuts, costs


def _pack(path: str, window: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        global _TOKENIZER
        if "_TOKENIZER" not in globals() or _TOKENIZER[0] != path:
            _TOKENIZER = path, WordTokenizer(path)
        tokenizer, sequence = _TOKENIZER[1], TaskContext.get().partitionId() << 40
        #: Tokens not yet packed, and their documents: id, size, and how many tokens came before.
        held, rest = np.zeros(0, np.int32), []

        def pieces(ids, docs, windows):
            nonlocal sequence
            bounds = np.append(0, np.cumsum([size - before for _, size, before in docs]))
            edges = np.union1d(bounds, np.append(0, windows))
            edges = edges[edges <= windows[-1]]
            doc = np.searchsorted(bounds, edges[:-1], "right") - 1
            at = np.searchsorted(np.append(0, windows), edges[:-1], "right") - 1
            raw = ids[: windows[-1]].astype("<u4").tobytes()
            before = np.array([b for _, _, b in docs], np.int64)
            out = pa.RecordBatch.from_arrays([
                pa.array([docs[d][0] for d in doc.tolist()], pa.int64()), pa.array(edges[:-1] - bounds[doc] + before[doc]), pa.array(np.diff(edges)),
                pa.array([docs[d][1] for d in doc.tolist()], pa.int64()), pa.array(sequence + at), pa.array(edges[:-1] - np.append(0, windows)[at]),
                pa.array([raw[4 * a: 4 * b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += len(windows)
            return out

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for block in text_blocks(batch.column("text")):
                ids, starts, words, stops = tokenizer.encode(block.data, block.offsets)
                words, stops = (x + np.searchsorted(starts[1:], x) + len(held) for x in (words, stops))  # an end id follows each text
                ids = np.insert(ids, starts[1:], end)
                doc_ends = starts[1:] + np.arange(1, len(starts))
                sizes = np.diff(np.append(0, doc_ends)).tolist()
                doc_ends = doc_ends + len(held)
                if rest:
                    doc_ends = np.append(np.cumsum([s - b for _, s, b in rest]), doc_ends)
                docs = rest + [(n, s, 0) for n, s in zip(names[block.first: block.last], sizes)]
                ids = np.concatenate([held, ids])
                windows = cut_windows(*_possible_cuts(words, stops, doc_ends, len(ids), window), window)
                full = np.array(windows[:-1])
                if len(full):
                    yield pieces(ids, docs, full)
                done = int(full[-1]) if len(full) else 0
                held, rest, at = ids[done:], [], 0
                for name, size, before in docs:
                    last = at + size - before
                    if last > done:
                        rest.append((name, size, before + max(0, done - at)))
                    at = last
        if len(held):
            # What remains would be padded most. Powers of two need no padding.
            sizes = [1 << k for k in range(len(held).bit_length() - 1, -1, -1) if len(held) >> k & 1]
            yield pieces(held, rest, np.cumsum(sizes))
        tokenizer.rest()
    return run


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end: int = END,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all documents, each followed by the id ``end``, into sequences of at most ``window`` tokens.

    Returns a row for each piece: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``doc_tokens`` (all its tokens), ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` as little-endian unsigned 32-bit numbers. A sequence
    shorter than the window is to be padded, unless its length is a power of two. A null or empty
    text has the end id alone. Repeated rows are packed again. The file at
    ``tokenizer_path`` must be readable on every executor.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(gives_back(_pack(tokenizer_path, window, end)),
                           "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
                           ).withColumnRenamed("doc_id", id_column)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every text of ``documents`` goes, with a checksum of its ids instead of the ids."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
