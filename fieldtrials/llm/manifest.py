"""A Merkle manifest: one digest for a dataset and a proof for every row.

The rows of a group are the leaves of a binary tree, and the groups' roots are
the leaves of one more tree.  A row's proof lists the digests that stand beside
its way to the top: with them anyone can recompute the dataset's digest from
that row alone.

Proofs are found by pointer jumping.  Every node first knows the step to its
parent.  Then nodes are joined with their own ancestors, again and again: each
join appends the ancestor's segment and doubles the distance covered, so a tree
of height ``h`` takes ``log2(h)`` joins.
"""

from __future__ import annotations

import hashlib
from functools import partial, reduce
from typing import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrials.operators.grouped import map_groups
from fieldtrials.operators.ordering import with_position
from fieldtrials.schemas import fields
from fieldtrials.session import stored

#: Levels of a tree that one task builds at once, from at most 2 ** LEVELS nodes.
LEVELS = 10
#: The most rows of a table that a join sends to every worker.
BROADCAST_ROWS = 2_000

NODES = fields("tree bigint, level bigint, place bigint, digest string, step string")


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, ``:`` and itself,
    ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _sent(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcasting if it has few enough ``rows``."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _subtree(levels: int, head: dict, rows: pd.DataFrame) -> list[tuple]:
    """All nodes over up to 2 ** ``levels`` neighbours of one level.

    A node's step says where its sibling stands (``l`` or ``r``) and gives its
    digest; it is ``.`` without one.  The topmost node has no step, or an empty
    one if the tree goes on above it."""
    rows = rows.sort_values("place")
    level, place, height = (int(rows[c].iloc[0]) for c in ("level", "place", "height"))
    digests, top, out = rows["digest"].tolist(), min(level + levels, height), []
    while level < top:
        pairs = [digests[i:i + 2] for i in range(0, len(digests), 2)]
        for i, pair in enumerate(pairs):
            steps = [f"r{pair[1]}", f"l{pair[0]}"] if len(pair) == 2 else ["."]
            out += [(head["tree"], level, place + 2 * i + k, pair[k], step) for k, step in enumerate(steps)]
        digests, place, level = [_sha("".join(pair)) for pair in pairs], place // 2, level + 1
    return out + [(head["tree"], level, place, digests[0], None if level == height else "")]


def tree_nodes(leaves: DataFrame, heights: DataFrame, trees: int, tallest: int) -> DataFrame:
    """Every node of the trees over ``leaves`` (``tree``, ``place``, ``digest``).

    Two neighbours become one parent; a last one without a neighbour gets a
    parent of its own.  ``heights`` has the height of each ``tree``.
    """
    partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    todo, parts = leaves.select("tree", F.lit(0).cast("long").alias("level"), "place", "digest"), []
    for _ in range(0, max(tallest, 1), LEVELS):
        neighbours = todo.join(_sent(heights, trees), "tree").withColumn("part", F.shiftright("place", LEVELS))
        built = stored(map_groups(neighbours, ["tree", "part"], partial(_subtree, LEVELS), NODES, partitions), "tree-nodes")
        parts.append(built.where("step IS NULL OR step != ''"))
        todo = built.where("step = ''").drop("step")
    return reduce(DataFrame.unionByName, parts)


def _jump(rows: DataFrame, nodes: DataFrame, distance: int, leaves: int, trees: int) -> DataFrame:
    """``rows`` with the ``steps`` of their ancestors ``distance`` levels up appended.
    A row whose steps end at the top has no such ancestor and stays as it is."""
    above = nodes.where(F.col("level") % (2 * distance) == distance).select(
        F.col("tree").alias("a_tree"), F.col("level").alias("a_level"), F.col("place").alias("a_place"), F.col("steps").alias("a_steps"))
    met = ((F.col("tree") == F.col("a_tree")) & (F.col("level") + distance == F.col("a_level"))
           & (F.shiftright("place", distance) == F.col("a_place")))
    # Each level has at most half as many nodes as the one below and one more per tree.
    most = 2 * (leaves >> distance) + 64 * trees
    return (rows.join(_sent(above, most), met, "left")
            .withColumn("steps", F.when(F.col("a_steps").isNull(), F.col("steps")).otherwise(F.concat("steps", "a_steps")))
            .drop("a_tree", "a_level", "a_place", "a_steps"))


def steps_to_top(nodes: DataFrame, leaves: int, trees: int, tallest: int) -> DataFrame:
    """``tree``, ``place`` and all ``steps`` to the top of every leaf in ``nodes``."""
    one = nodes.select("tree", "level", "place", F.when(F.col("step").isNotNull(), F.array("step"))
                       .otherwise(F.array().cast("array<string>")).alias("steps"))
    lowest, inner, distance = one.where("level = 0"), one.where("level > 0"), 1
    while distance < tallest:
        lowest = _jump(lowest, inner, distance, leaves, trees)
        inner = stored(_jump(inner.where(F.col("level") % (2 * distance) == 0), inner, distance, leaves, trees), "tree-steps")
        distance *= 2
    return lowest.drop("level")


def _trees(leaves: DataFrame) -> tuple[DataFrame, int, int, int]:
    """The ``height`` of each tree, then the numbers of leaves and trees and the largest height."""
    last = leaves.groupBy("tree").agg(F.max("place").alias("last"))
    # A tree is as high as its last place has binary digits.
    heights = stored(last.select("tree", F.when(F.col("last") == 0, 0).otherwise(F.length(F.bin("last"))).cast("long").alias("height"),
                                 "last"), "tree-heights")
    total, trees, tallest = heights.agg(F.sum(F.col("last") + 1), F.count("*"), F.max("height")).first()
    return heights.drop("last"), total or 0, trees, tallest or 0


def with_proofs(leaves: DataFrame, id_column: str = "doc_id", group: str = "lang") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``steps``.

    ``leaves`` has one row per leaf with its digest in ``leaf``.  Per ``group``,
    leaves ascend by ``id_column`` (nulls first; equal ids by their digest), and the
    groups' roots by the group's bytes, null first.  ``steps`` lead from the leaf
    to the dataset's root, see :func:`folded` and :func:`siblings`.  An empty table
    has no root and gives no rows.
    """
    spark, names = leaves.sparkSession, [c for c in leaves.columns if c not in ("subroot", "root", "steps")]
    # The rows travel as one column, so no name of theirs can clash.
    rows = stored(leaves.select(F.struct(*names).alias("row"), "leaf", F.col(id_column).alias("id"), F.col(group).alias("group")), "leaves")
    groups = stored(with_position(spark, rows.select(F.col("group").alias("named")).distinct(), [F.col("named").asc_nulls_first()])
                    .select("named", (F.col("position") - 1).alias("tree")), "tree-groups")
    numbered = rows.join(_sent(groups, groups.count()), F.col("group").eqNullSafe(F.col("named"))).drop("group", "named")
    numbered = stored(with_position(spark, numbered, [F.col("tree"), F.col("id").asc_nulls_first(), F.col("leaf")]), "leaf-places")
    first = stored(numbered.groupBy("tree").agg(F.min("position").alias("first")), "first-leaves")
    placed = numbered.join(_sent(first, first.count()), "tree").withColumn("place", F.col("position") - F.col("first"))

    digests = placed.select("tree", "place", F.col("leaf").alias("digest"))
    heights, total, trees, tallest = _trees(digests)
    nodes = tree_nodes(digests, heights, trees, tallest)
    subroots = stored(nodes.where("step IS NULL").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest"),
                      "subroots")
    top_heights, _, _, top_height = _trees(subroots)
    top_nodes = stored(tree_nodes(subroots, top_heights, 1, top_height), "top-nodes")
    root = top_nodes.where("step IS NULL").select("digest").first()
    upper = stored(steps_to_top(top_nodes, trees, 1, top_height).join(subroots, ["tree", "place"]).select(
        F.col("place").alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("upper")), "upper-steps")
    return (placed.join(steps_to_top(nodes, total, trees, tallest), ["tree", "place"]).join(_sent(upper, trees), "tree")
            .select("row.*", "subroot", F.lit(root and root[0]).alias("root"), F.concat("steps", "upper").alias("steps")))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a ``leaf`` and its ``steps``."""
    def parent(digest: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("l"), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling)), 256)

    return F.aggregate(steps, leaf, parent)


def siblings(steps: Column) -> Column:
    """The siblings' digests, from the leaf upwards, as one text."""
    return F.array_join(F.transform(steps, lambda step: F.substring(step, 2, 64)), "")
