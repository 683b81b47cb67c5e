"""Walking parent links (adjacency lists) with a guard against cycles.

Both walks advance one level per iteration with an equi-join of the frontier
against the edge list, so each level is a distributed join; the loop runs once
per tree level on the driver and only counts the frontier. Every few levels
the accumulated result is checkpointed to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHECKPOINT_EVERY = 4


def ancestors(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """All (ancestor_id, descendant_id, distance) pairs reachable upward.

    From each node the walk follows ``parent_col`` until it reaches a missing
    parent or a node it already visited, so a cycle ends; a node is never its
    own ancestor. ``distance`` is the shortest number of steps.
    """
    edges = (nodes.where(F.col(parent_col).isNotNull())
             .select(F.col(id_col).alias("_child"), F.col(parent_col).alias("_parent")).distinct())
    # A link to a parent that is not a node ends the walk.
    ids = nodes.select(F.col(id_col).alias("_node")).distinct()
    edges = edges.join(ids, edges["_parent"] == ids["_node"], "left_semi")
    frontier = edges.where(F.col("_child") != F.col("_parent")).select(
        F.col("_parent").alias("ancestor_id"), F.col("_child").alias("descendant_id"),
        F.lit(1).alias("distance"))
    result = frontier
    level = 1
    while True:
        step = (frontier.join(edges, frontier["ancestor_id"] == edges["_child"])
                .select(F.col("_parent").alias("ancestor_id"), "descendant_id",
                        (F.col("distance") + 1).alias("distance"))
                .where(F.col("ancestor_id") != F.col("descendant_id")))
        step = step.join(result.select("ancestor_id", "descendant_id"),
                         ["ancestor_id", "descendant_id"], "left_anti").distinct()
        level += 1
        if level % _CHECKPOINT_EVERY == 0:
            step = step.checkpoint(eager=True)
        if step.isEmpty():
            break
        result = result.unionByName(step)
        if level % _CHECKPOINT_EVERY == 0:
            result = result.checkpoint(eager=True)
        frontier = step
    return result


def forest(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """Rows reachable downward from the roots (NULL parent), with depth and path.

    Returns every column of ``nodes`` plus ``depth`` (0 for a root) and
    ``path`` (ids from the root down to the row). Rows in or under a parent
    cycle, or under a missing parent, are not reachable and are left out.
    """
    level = nodes.where(F.col(parent_col).isNull()).select(
        F.col(id_col).alias("_id"), F.lit(0).alias("depth"), F.array(F.col(id_col)).alias("path"))
    reached = level
    edges = nodes.where(F.col(parent_col).isNotNull()).select(
        F.col(id_col).alias("_cid"), F.col(parent_col).alias("_pid"))
    depth = 0
    while True:
        nxt = (level.join(edges, level["_id"] == edges["_pid"])
               .select(F.col("_cid").alias("_id"), (F.col("depth") + 1).alias("depth"),
                       F.concat("path", F.array(F.col("_cid"))).alias("path")))
        nxt = nxt.join(reached.select("_id"), "_id", "left_anti")
        depth += 1
        if depth % _CHECKPOINT_EVERY == 0:
            nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt)
        if depth % _CHECKPOINT_EVERY == 0:
            reached = reached.checkpoint(eager=True)
        level = nxt
    return nodes.join(reached, nodes[id_col] == reached["_id"]).drop("_id")
