"""Sums of fixed-size vectors over all partitions, for models that are counts or gradients."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.textblocks import gives_back

#: Values in a part of a vector; the parts of all partitions are added up in parallel.
PART = 16_384


def vector_parts(rows: DataFrame, size: int, vectors: Callable[[pa.RecordBatch], Iterator[np.ndarray]], part: int = PART) -> DataFrame:
    """The sum of ``vectors(batch)``, each of ``size`` numbers, over all rows, as rows of ``part`` numbers each.

    Each task adds up its own first, so what travels is one vector for each task.
    Parts without anything but zeros are left out.
    """
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for vector in vectors(batch):
                total += vector
        yield _rows({k: total[k * part: (k + 1) * part] for k in range(-(-size // part))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, p in zip(batch.column("part").to_pylist(), batch.column("total").to_pylist()):
                totals[k] = totals[k] + np.frombuffer(p) if k in totals else np.frombuffer(p)
        yield _rows(totals)

    schema = "part int, total binary"
    return rows.mapInArrow(gives_back(own), schema).repartition("part").mapInArrow(gives_back(add), schema)


def _rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    parts = {k: p for k, p in parts.items() if p.any()}
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array([p.tobytes() for p in parts.values()], pa.binary())], names=["part", "total"])


def vector_total(rows: DataFrame, size: int, vectors: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """The same sum as one vector on the driver, for models of a fixed size."""
    out = np.zeros(size)
    for k, p in vector_parts(rows, size, vectors).collect():
        out[k * PART: (k + 1) * PART] = np.frombuffer(p)
    return out
