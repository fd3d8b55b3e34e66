"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from strata.llm.textblocks import SpanHash, lower_ascii, mix, text_blocks, word_bounds

SHINGLE_WORDS = 5


def _weights(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_blocks(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first row, the distinct shingle hashes of all its texts, and each text's bounds in them.

    Letters A-Z count as lower case. A text with fewer than ``words`` words has
    its whole sequence as one shingle; a text without words has none.
    """
    weights = _weights(words)
    for block in text_blocks(column):
        data = lower_ascii(block.data)
        starts, ends, first = word_bounds(data, block.offsets)
        hashes = SpanHash(data)(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        counts = np.diff(first)
        whole = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for j in range(words):
            whole += hashes[j: j + len(whole)] * weights[j]
        whole = mix(whole)
        sets = []
        for at, count in zip(first.tolist(), counts.tolist()):
            if count >= words:
                found = np.sort(whole[at: at + count - words + 1])
                fresh = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=fresh[1:])
                sets.append(found[fresh])
            elif count:
                sets.append(mix((hashes[at: at + count] * weights[:count]).sum(keepdims=True)))
            else:
                sets.append(hashes[:0])
        bounds = np.zeros(len(sets) + 1, np.int64)
        np.cumsum([len(s) for s in sets], out=bounds[1:])
        yield block.first, np.concatenate(sets), bounds
