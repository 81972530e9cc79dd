"""Graph walks over edge lists, as iterative DataFrame joins.

Each round is one join of the current frontier with the edges plus an anti
join against what is already known. The loop stops when a round adds nothing,
so cycles end by themselves. Every round's result is written to the
session's reliable checkpoint folder: the plan stays short however deep the
walk goes, and a lost executor recomputes one round, not the whole walk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.sources.warehouse import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    """The same rows, written to the checkpoint folder and read back.

    A checkpointed DataFrame would keep what the optimizer knows about its columns, and over many rounds that knowledge grows
    until planning takes longer than the work.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/graph-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reachable_edges(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every edge reachable from each seed, with its smallest hop number.

    ``edges``: ``edge_id, src, dst`` (one row per edge); ``seeds``: ``seed, node``.
    Hop 1 are the edges leaving a seed's node; an edge is at hop n + 1 when it
    leaves the target of an edge at hop n. Result: ``seed, edge_id, src, dst, hop``,
    one row per (seed, edge).
    """
    e = edges.select("edge_id", "src", "dst")
    frontier = (
        seeds.select("seed", F.col("node").alias("src"))
        .distinct()
        .join(e, "src")
        .select("seed", "edge_id", "src", "dst", F.lit(1).alias("hop"))
        .dropDuplicates(["seed", "edge_id"])
    )
    frontier = _cut(frontier)
    visited = frontier.select("seed", "edge_id", "src", "dst", "hop")
    hop = 1
    while not frontier.isEmpty():
        hop += 1
        nodes = frontier.select("seed", F.col("dst").alias("src")).distinct()
        step = nodes.join(e, "src").select("seed", "edge_id", "src", "dst", F.lit(hop).alias("hop"))
        fresh = step.join(visited.select("seed", "edge_id"), ["seed", "edge_id"], "left_anti").dropDuplicates(
            ["seed", "edge_id"]
        )
        frontier = _cut(fresh)
        visited = visited.unionByName(frontier)
    return visited


def _smallest_reaching(pairs: DataFrame) -> DataFrame:
    """``node, label``: the smallest node from which each node of ``pairs`` (``src, dst``) can be reached, itself included.

    Every round takes one step along the edges and then the label of the label, which can be
    reached from as well, so long paths are walked in leaps.
    """
    nodes = pairs.select(F.col("src").alias("node")).union(pairs.select("dst")).distinct()
    labels = _cut(nodes.select("node", F.col("node").alias("label")))
    while True:
        pushed = pairs.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        near = labels.union(pushed).groupBy("node").agg(F.min("label").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("__next"))
        moved = _cut(
            near.join(further, "label")
            .join(labels.withColumnRenamed("label", "__old"), "node")
            .select("node", F.least("label", "__next").alias("label"), "__old")
        )
        labels = moved.select("node", "label")
        if moved.filter(F.col("label") != F.col("__old")).isEmpty():
            return labels


def strongly_connected(pairs: DataFrame) -> DataFrame:
    """``node, component``: nodes that reach each other share the smallest of them; others are on their own.

    Each node gets the smallest node that reaches it and the smallest that it
    reaches. Where both are the same, it is in that node's component. Nodes of one component
    agree in both, so edges between nodes that don't are dropped, which cuts long
    chains into short ones, and the rest is labelled again.
    """
    rest = _cut(pairs.select("src", "dst").distinct())
    nodes = rest.select(F.col("src").alias("node")).union(rest.select("dst")).distinct()
    found = None
    while not rest.isEmpty():
        ahead = _smallest_reaching(rest)
        back = _smallest_reaching(rest.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        both = _cut(ahead.join(back.withColumnRenamed("label", "__back"), "node"))
        done = both.filter("label = __back").select("node", F.col("label").alias("component"))
        found = done if found is None else found.union(done)
        open_nodes = both.filter("label != __back").select("node", F.struct("label", "__back").alias("__class"))
        at = [open_nodes.select(F.col("node").alias(end), F.col("__class").alias(f"__{end}")) for end in ("src", "dst")]
        rest = _cut(rest.join(at[0], "src").join(at[1], "dst").filter("__src = __dst").select("src", "dst"))
    if found is None:
        return nodes.select("node", F.col("node").alias("component"))
    return _cut(nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component")))


def _levels(edges: DataFrame) -> DataFrame:
    """``node, level`` of an acyclic graph (``src, dst``, distinct): 1 without incoming edges, else 1 + the highest before it.

    A node with one incoming edge hangs on the node before it. Such chains are
    shortened by leaps to the next node where paths meet, and only those nodes are levelled round by round.
    """
    ins = _cut(edges.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("__n"), F.min("src").alias("anchor")))
    hanging = _cut(ins.filter("__n = 1").select("node", "anchor", F.lit(1).alias("steps")))
    while True:
        further = hanging.select(F.col("node").alias("anchor"), F.col("anchor").alias("__next"), F.col("steps").alias("__more"))
        moved = _cut(hanging.join(further, "anchor", "left"))
        hanging = moved.select(
            "node", F.coalesce("__next", "anchor").alias("anchor"), (F.col("steps") + F.coalesce("__more", F.lit(0))).alias("steps")
        )
        if moved.filter("__next IS NOT NULL").isEmpty():
            break
    meeting = edges.join(ins.filter("__n > 1").select(F.col("node").alias("dst")), "dst")
    by_source = hanging.select(F.col("node").alias("src"), "anchor", "steps")
    jumps = _cut(
        meeting.join(by_source, "src", "left")
        .groupBy("dst", F.coalesce("anchor", "src").alias("src"))
        .agg((F.max(F.coalesce("steps", F.lit(0))) + 1).alias("steps"))
    )
    levels = _cut(jumps.select(F.col("dst").alias("node"), F.lit(1).alias("level")).distinct())
    while True:
        before = levels.select(F.col("node").alias("src"), F.col("level").alias("__before"))
        reached = jumps.join(before, "src", "left").groupBy(F.col("dst").alias("node"))
        raised = reached.agg(F.max(F.coalesce("__before", F.lit(1)) + F.col("steps")).alias("level"))
        moved = _cut(raised.join(levels.withColumnRenamed("level", "__old"), "node"))
        levels = moved.select("node", "level")
        if moved.filter("level != __old").isEmpty():
            break
    at_anchor = levels.select(F.col("node").alias("anchor"), F.col("level").alias("__at"))
    hung = hanging.join(at_anchor, "anchor", "left").select("node", (F.coalesce("__at", F.lit(1)) + F.col("steps")).alias("level"))
    first = edges.select(F.col("src").alias("node")).distinct().join(ins, "node", "left_anti").select("node", F.lit(1))
    return levels.union(hung).union(first)


def waves(edges: DataFrame) -> DataFrame:
    """``node, wave, group_size``: an order in which every node comes after all that lead to it.

    ``edges`` (``src, dst``) may repeat; one with a NULL end is left out. Nodes on common cycles form a group and
    share a wave. A group without edges from others is in wave 1, any other in the wave after the
    last of those that lead to it. No edges, no rows.
    """
    known = _cut(edges.filter("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst").distinct())
    groups = _cut(strongly_connected(known))
    ends = [groups.select(F.col("node").alias(end), F.col("component").alias(f"__{end}")) for end in ("src", "dst")]
    between = known.join(ends[0], "src").join(ends[1], "dst").filter("__src != __dst")
    levels = _levels(_cut(between.select(F.col("__src").alias("src"), F.col("__dst").alias("dst")).distinct()))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return (
        groups.join(sizes, "component")
        .join(levels.withColumnRenamed("node", "component"), "component", "left")
        .select("node", F.coalesce("level", F.lit(1)).cast("int").alias("wave"), "group_size")
    )


def edges_on_cycles(edges: DataFrame) -> DataFrame:
    """Edges (``edge_id, src, dst``) that lie on a directed cycle.

    An edge is on a cycle when its target reaches its source, that is when both
    ends share a strongly connected component (a self loop included).
    """
    comp = strongly_connected(edges)
    return (
        edges.join(comp.select(F.col("node").alias("src"), F.col("component").alias("__cs")), "src")
        .join(comp.select(F.col("node").alias("dst"), F.col("component").alias("__cd")), "dst")
        .filter(F.col("__cs") == F.col("__cd"))
        .select("edge_id", "src", "dst")
    )
