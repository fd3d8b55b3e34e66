"""The manifest against plain Merkle trees over small rows made up for the tests, odd ones included."""

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm.manifest import fold, manifest, proof_digest, row_digest

SCHEMA = "id long, place string, note string, leaf string, size string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves, fan):
    """The root, and for each leaf its siblings on the way up."""
    proofs, own, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for k, at in enumerate(own):
            run = level[at - at % fan: at - at % fan + fan]
            proofs[k] += run[: at % fan] + run[at % fan + 1:]
        own = [at // fan for at in own]
        level = [digest(*level[k: k + fan]) for k in range(0, len(level), fan)]
    return level[0], proofs


def plain(rows, fan):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0, digest(*map(encoded, row))), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    ordered = [[key[2] for key, _ in sorted(groups[g], key=lambda x: x[0])] for g in names]
    trees = [tree(leaves, fan) for leaves in ordered]
    root, upper = tree([t[0] for t in trees], fan)
    return sorted((leaf, t[0], root, digest(*proof, *above)) for leaves, t, above in zip(ordered, trees, upper) for leaf, proof in zip(leaves, t[1]))


@pytest.mark.parametrize("fan", [2, 3, 16])
def test_same_as_plain_trees(spark, fan):
    rows = [(k if k % 11 else None, ["a", "é", None, "b", ""][k % 5] if k > 60 else "a", None if k % 7 == 0 else "x" * (k % 4), "l", "s") for k in range(90)]
    rows += rows[:20] + [(500, "alone", "ß", "l", "s")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest(table, row_digest(*[F.col(c) for c in table.columns]), "place", "id", keep=("note",), fan=fan)
    assert got.columns == ["id", "note", "leaf", "subroot", "root", "path"]
    found = got.select("leaf", "subroot", "root", proof_digest(F.col("path")), fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert sorted(tuple(r[:4]) for r in found) == plain(rows, fan)
    assert all(r.folded == r.root for r in found)
    assert got.where(fold(row_digest(F.lit("changed")), F.col("path")) == F.col("root")).count() == 0


def test_one_row_and_none(spark):
    table = spark.createDataFrame([(1, None, None, "", "")], SCHEMA)
    leaf = row_digest(F.col("id"))
    only = manifest(table, leaf, "place", "id").first()
    assert only.leaf == only.subroot == only.root == digest("1:1") and only.path == []
    assert manifest(table.where("id > 1"), leaf, "place", "id").count() == 0
