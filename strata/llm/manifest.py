"""A manifest of a dataset as Merkle trees: one tree for each group of rows, and one over their roots.

Whoever holds the root can tell from a row and its proof, the digests of its siblings on
the way up, whether the row is unchanged, without reading any other row.

Every level is a self-join: the node in slot zero of each run computes the places of its siblings by
shifting its own, meets them there, and emits the parent. Runs spread evenly over tasks, however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.windows import SlicedOrder
from strata.session import cut_lineage

FAN = 16
#: Bytes of a digest.
DIGEST = 32
PATH = "array<struct<left:binary,right:binary>>"


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in turn as lower-case hex: a null as ``-``, any other as its UTF-8 size in bytes, ``:`` and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _runs(nodes: DataFrame, fan: int) -> DataFrame:
    """The digests of each run of siblings, one after the other as bytes, and that of their parent."""
    last = F.least(F.col("place") + fan, F.col("size")) - 1
    wanted = nodes.where(F.col("place") % fan == 0).select("tree", "size", F.floor(F.col("place") / fan).alias("run"), F.explode(F.sequence("place", last)).alias("place"))
    met = wanted.join(nodes.select("tree", "place", "digest"), ["tree", "place"])
    runs = met.groupBy("tree", "run", "size").agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
    joined = F.aggregate("nodes", F.lit(b""), lambda done, node: F.concat(done, node["digest"]))
    return runs.select("tree", "run", F.ceil(F.col("size") / fan).alias("size"), joined.alias("digests")).withColumn(
        "parent", F.unhex(F.sha2(_hex(F.col("digests")), 256)))


def _step(slot: Column) -> Column:
    """What lies left and right of a slot in the run of its row."""
    at = (slot * DIGEST).cast("int")
    return F.array(F.struct(F.substring("digests", F.lit(1), at).alias("left"), F.substring("digests", at + DIGEST + 1, F.octet_length("digests")).alias("right")))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path, both as returned by ``manifest``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(_hex(step["left"]), node, _hex(step["right"])), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings' digests as hex text, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(_hex(step["left"]), _hex(step["right"]))), ""), 256)


def _with_paths(leaves: DataFrame, fan: int, above: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Adds ``top``, the root of each leaf's tree, and ``path``: the steps in its own tree, then those that ``above(roots)`` has for the tree."""
    nodes, levels, roots = leaves.select("tree", "place", "size", "digest"), [], []
    size = nodes.agg(F.max("size")).first()[0] or 1
    while True:
        roots.append(nodes.where("size = 1").select("tree", F.col("digest").alias("top")))
        if size == 1:
            break
        levels.append(cut_lineage(_runs(nodes.where("size > 1"), fan)))
        nodes = levels[-1].select("tree", F.col("run").alias("place"), "size", F.col("parent").alias("digest"))
        size = -(-size // fan)
    every = roots[0]
    for some in roots[1:]:
        every = every.union(some)
    ends = above(every) if above else every.withColumn("path", F.array().cast(PATH))

    higher = None
    for runs in reversed(levels):
        own = runs.where("size = 1").join(ends, "tree").select("tree", "run", "digests", "top", "path")
        if higher is not None:
            own = own.union(_up(runs.where("size > 1").select("tree", F.col("run").alias("place"), F.col("digests").alias("own")), higher, fan).select("tree", "place", "own", "top", "path"))
        higher = own
    alone = leaves.where("size = 1").join(ends, "tree")
    return alone if higher is None else alone.unionByName(_up(leaves.where("size > 1"), higher, fan))


def _up(nodes: DataFrame, runs: DataFrame, fan: int) -> DataFrame:
    """Adds to each node the path through its run, which goes on as that of the run's parent."""
    met = nodes.withColumn("run", F.floor(F.col("place") / fan)).join(runs, ["tree", "run"])
    return met.withColumn("path", F.concat(_step(F.col("place") % fan), "path")).drop("run", "digests")


def manifest(rows: DataFrame, leaf: Column, group: str, order: str, keep: tuple[str, ...] = (), fan: int = FAN) -> DataFrame:
    """The place of every row in the dataset's trees.

    ``leaf`` is the row's digest as lower-case hex, such as ``row_digest`` gives. Within
    each value of ``group``, leaves ascend by ``order``. While a level has several nodes, every
    ``fan`` consecutive ones become one, the digest of their hex texts put together; a
    last run may be shorter. The roots of the groups, in their order by UTF-8 bytes, make up one more such tree.

    Returns for each row ``order``, the columns named in ``keep``, ``leaf``, ``subroot``
    (the root of its group), ``root`` and ``path`` (for each level the digests ``left`` and
    ``right`` of the node, as bytes). Rows without a group form one that comes first; rows
    without ``order`` come first in their group. Rows that share it are ordered by their digests, so the
    result doesn't depend on how rows are laid out. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(f"`{order}`").alias("order"), F.unhex(leaf).alias("digest"),
                         F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("kept"))
    numbered = SlicedOrder(leaves, "tree", ["order", "digest"]).row_number("place", "size", number_type="bigint")
    leaves = cut_lineage(numbered.withColumn("place", F.col("place") - 1))

    def forest(tops: DataFrame) -> DataFrame:
        """The roots of all groups make up a tree themselves."""
        groups = SlicedOrder(tops.select(F.lit(0).alias("all"), F.col("tree").alias("name"), F.col("top").alias("digest")), "all", ["name"])
        groups = groups.row_number("place", "size", number_type="bigint").withColumn("place", F.col("place") - 1).withColumnRenamed("all", "tree")
        return cut_lineage(_with_paths(cut_lineage(groups), fan).select(F.col("name").alias("tree"), F.struct(F.col("digest").alias("own"), F.col("top").alias("root")).alias("top"), "path"))

    out = _with_paths(leaves, fan, forest)
    return out.select(F.col("order").alias(order), *[F.col(f"kept.`{c}`") for c in keep],
                      _hex(F.col("digest")).alias("leaf"), _hex(F.col("top.own")).alias("subroot"), _hex(F.col("top.root")).alias("root"), "path")


def document_digest(text: Column | None = None) -> Column:
    """The digest of a row of documents, or of what it would be with another text."""
    return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col("text") if text is None else text)
