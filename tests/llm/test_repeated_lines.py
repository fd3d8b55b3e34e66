"""Shared lines against a plain version on texts made up for the tests, odd ones included."""

import hashlib
import random
import re

import numpy as np
import pytest

from strata.llm.repeated_lines import CuckooFilter, LineIndex

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(SPACE))


def plain(rows, indexed):
    last, docs = {}, {}
    for doc, text in indexed:
        for k in {key(line) for line in (text or "").split("\n")}:
            docs.setdefault(k, set()).add(doc)
    last = {k: max(d, key=lambda x: (x is not None, x)) for k, d in docs.items() if len(d) >= 3 and len(k) >= 20}
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if last.get(key(line), doc) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    lines = ["All rights reserved by nobody", "  ALL rights reserved by nobody\t", "short", "", "é" * 20, "é" * 19, "É" * 20, "x\x0by" * 9, " ",
             *["".join(draw.choice("ab c") for _ in range(22)) for _ in range(60)]]
    texts = ["\n".join(draw.choice(lines) for _ in range(draw.randint(0, 9))) for _ in range(60)] + [None, "\n", "a\n", lines[0], "\n".join(lines) * 20]
    return [*enumerate(texts), (None, lines[0]), (None, lines[4]), (3, texts[3]), (4, lines[0])]


def cleaned(index, table):
    return sorted(map(tuple, index.clean(table).select("row.doc_id", "n_lines", "n_dropped", "kept_sha256").collect()), key=str)


def test_same_as_plain_version_while_documents_come_and_go(spark, rows):
    frame = lambda some: spark.createDataFrame([(d, t, "x", 1) for d, t in some], "doc_id long, text string, a string, shard int").repartition(3)
    every, early, late = frame(rows), rows[:30], rows[30:]
    index = LineIndex(shards=3).add(every)
    assert cleaned(index, every) == plain(rows, rows)
    without = index.remove(frame(late))
    assert cleaned(without, every) == plain(rows, early)
    assert cleaned(without.add(frame(late)), every) == plain(rows, rows)
    nothing = without.remove(frame(early))
    assert cleaned(nothing, every) == plain(rows, [])
    assert cleaned(index, frame([])) == [] and cleaned(LineIndex().add(frame([])), every) == plain(rows, [])


def test_filter_never_misses_and_forgets():
    draw = np.random.default_rng(2)
    a, b = (draw.integers(1, 1 << 63, 50_000).astype(np.uint64) for _ in range(2))
    held = CuckooFilter.for_keys(30_000)
    assert held.add(a[:30_000], b[:30_000]) and held.has(a[:30_000], b[:30_000]).all()
    assert held.has(a[30_000:], b[30_000:]).mean() < 0.001
    assert held.remove(a[:20_000], b[:20_000]).all()
    assert held.has(a[20_000:30_000], b[20_000:30_000]).all() and held.has(a[:20_000], b[:20_000]).mean() < 0.001
    small = CuckooFilter.for_keys(10)
    assert not small.add(a, b) and not small.cells.any()
