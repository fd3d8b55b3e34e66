"""Grouping helpers: whole groups from sorted batches, bounded blocks of large groups, and links that span them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by a 64-bit ``key``: tables of whole groups, and the bounds of the groups in each."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield _bounded(pa.concat_tables(held), key)
            held = []
        last = int(np.searchsorted(keys != keys[-1], False)) if keys[0] == keys[-1] else int(np.flatnonzero(keys != keys[-1])[-1]) + 1
        if last:
            yield _bounded(pa.concat_tables([*held, table.slice(0, last)]), key)
            held = []
        held.append(table.slice(last))
    if held:
        yield _bounded(pa.concat_tables(held), key)


def _bounded(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def in_block_pairs(df: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Split each group into blocks and deal out all pairs of blocks, so that any two members meet in one task.

    Adds ``pair`` (what to partition and sort by) and ``side``: 1 for rows of the
    second of two different blocks. Groups with one block keep one copy of each row.
    """
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return (df.withColumn("_blocks", blocks.cast("int")).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("pair", F.xxhash64(group, low, high))
            .withColumn("side", (F.col("_own") > F.col("_other")).cast("int"))
            .drop("_blocks", "_own", "_other"))


def spanning_edges(side: np.ndarray, matches: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Spanning edges of the graph in which ``matches(i, rest)`` tells which of the members ``rest`` are neighbours of i.

    Members found once are not compared again, so a large group of copies costs
    little more than comparing all of them with the first. If there are two sides, only members of different ones are compared.
    """
    crossed, rest, edges = side.any(), np.arange(len(side)), []
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            fits = side[rest] != side[i] if crossed else np.ones(len(rest), bool)
            if fits.any():
                fits[fits] = matches(i, rest[fits])
                edges += [(i, j) for j in rest[fits].tolist()]
                reached += rest[fits].tolist()
                rest = rest[~fits]
    return edges
