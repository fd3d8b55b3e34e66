"""Arrow text columns as numpy arrays: bounded blocks of bytes, word bounds and hashes.

Tasks that look at every byte of a text work on blocks of a few megabytes, so
the arrays they need stay small whatever the size of an Arrow batch. A single
text longer than the limit forms a block of its own and is never cut.
"""

from __future__ import annotations

import ctypes
import functools
import gc
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Block(NamedTuple):
    """Texts ``first`` to ``last`` of a batch: their bytes, and where each starts in them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def gives_back(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same task, which returns its memory to the system at the end.

    Spark keeps Python workers for later tasks, and what they have freed would otherwise stay theirs: with
    several idle ones, a large part of an executor's memory.
    """
    @functools.wraps(run)
    def wrapped(batches):
        try:
            yield from run(batches)
        finally:
            _POWERS.clear()
            gc.collect()
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
                trim(0)
    return wrapped


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and the offsets of its values; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = pa.types.is_large_binary(column.type)
    column = pc.fill_null(column if binary else column.cast(pa.large_string()), b"" if binary else "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts of about ``limit`` bytes."""
    data, bounds = utf8(column)
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, rows)
        yield Block(first, last, data[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The same bytes with A-Z in lower case."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (with the total last).

    Words are runs of bytes other than space and the ASCII controls 9 to 13.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= BLOCK_BYTES + 1:
            _POWERS[base] = have
    return have[:size]


class SpanHash:
    """Hashes of any spans of an array of bytes or 32-bit codes, each in constant time, from one running sum."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = _BYTE[data] if data.dtype == np.uint8 else mix(data + np.uint64(1))
        np.cumsum(values * _powers(_BASE, len(data)), out=self._sums[1:])
        self._shift = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts] + (ends - starts).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Hash of the span of ``length`` bytes or codes that starts at each one."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length: length + n] - self._sums[:n]) * self._shift[:n] + np.uint64(length))
