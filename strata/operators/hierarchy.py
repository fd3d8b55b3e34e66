"""Walking adjacency-list trees from their roots.

The walk is breadth first: level 1 is every row without a parent, and each
round joins the current frontier to the children whose parent it holds.
Rows in a cycle or under a missing parent are never reached, because no
chain of parents leads from them to a root. Every round also drops children
already reached, so even a malformed input (a repeated id, a cycle through a
root) cannot make the walk revisit a node; the walk ends when a frontier is
empty. A caller may set limits; the walk raises when it hits one, and never
returns part of a tree.

Each level is checkpointed to the shared checkpoint folder as it is found,
so the plan of the next round does not grow with the depth of the tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import cut_lineage


def walk_tree(nodes: DataFrame, id_col: str, parent_col: str, label: str | None = None,
              separator: str = " > ", max_depth: int | None = None, max_rows: int | None = None) -> DataFrame:
    """Reachable nodes with ``depth`` (roots at 1), ``root_id`` and ``path``.

    ``path`` joins the ``label`` values (``id_col`` as text when no label is
    given) from the root down. Raises when the tree has more than ``max_rows``
    rows or more than ``max_depth`` levels, if these are given.
    """
    label_expr = F.col(label) if label else F.col(id_col).cast("string")
    base = nodes.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent"),
                        label_expr.alias("_label"))
    frontier = (base.where(F.col("_parent").isNull())
                .select("_id", F.lit(1).alias("depth"), F.col("_id").alias("root_id"),
                        F.col("_label").alias("path")))
    frontier = cut_lineage(frontier)
    levels = [frontier]
    reached = frontier.select("_id")
    total = frontier.count()
    depth = 1
    while True:
        children = (base.join(frontier.select(F.col("_id").alias("_parent"), "depth", "root_id",
                                              F.col("path").alias("_ppath")), "_parent")
                    .join(reached, "_id", "left_anti")
                    .select("_id", (F.col("depth") + 1).alias("depth"), "root_id",
                            F.concat(F.col("_ppath"), F.lit(separator), F.col("_label")).alias("path")))
        children = cut_lineage(children)
        found = children.count()
        if found == 0:
            break
        total += found
        if max_depth is not None and depth >= max_depth:
            raise RuntimeError(f"the tree has more than {max_depth} levels")
        if max_rows is not None and total > max_rows:
            raise RuntimeError(f"tree walk reached more than {max_rows} rows")
        levels.append(children)
        reached = cut_lineage(reached.unionByName(children.select("_id")))
        frontier = children
        depth += 1
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.withColumnRenamed("_id", id_col).withColumn("depth", F.col("depth").cast("int"))
