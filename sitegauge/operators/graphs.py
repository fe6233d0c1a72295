"""Graph algorithms over edge DataFrames with `source` and `target` columns.

Each algorithm joins iteratively and checkpoints its state to shared storage, which truncates the
lineage and limits the cost of a lost executor to one iteration. All of them terminate on any
graph and have no depth limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.folders import materialize_with_metric, write_out
from sitegauge.operators.joins import lookup_join

# Number of BFS hops between checkpoints.
HOPS_PER_ITERATION = 4

# Edge tables up to this measured size are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_LINK = 64


def compute_shortest_depths(
    start_nodes: DataFrame,
    edges: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Run multiple breadth-first searches at once.

    `start_nodes` has the columns `walk` (the traversal ID) and `node`. Returns one row per
    traversal and reachable node, with the shortest path length as `depth`.
    """
    edge_bytes = F.octet_length("source") + F.octet_length("target") + _BYTES_PER_LINK
    edges, total_bytes = materialize_with_metric(edges, F.zeroifnull(F.sum(edge_bytes)))
    can_broadcast = total_bytes <= max_broadcast_bytes
    bfs_step = _make_bfs_step(F.broadcast(edges) if can_broadcast else edges)
    visited = start_nodes.select(
        "walk", "node", F.lit(0).alias("depth"), F.lit(True).alias("is_new")
    )
    frontier_size = 1
    while frontier_size:
        if can_broadcast:
            # A traversal adds at most one node per edge, so it fits in one task. Partitioning by
            # traversal avoids a shuffle on each hop.
            visited = visited.repartition("walk")
        for _ in range(HOPS_PER_ITERATION):
            visited = bfs_step(visited)
        visited, frontier_size = _checkpoint_iteration(visited, F.col("is_new"))
    return visited.drop("is_new")


def _make_bfs_step(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds the unvisited neighbours of the current frontier."""
    is_frontier_edge = (F.col("node") == F.col("source")) & F.col("is_new")
    self_and_neighbour = F.posexplode(F.array("node", "target")).alias("moves", "node")
    has_node = F.col("node").isNotNull()
    depth = F.min(F.col("depth") + F.col("moves")).alias("depth")
    is_new = (F.min("moves") == 1).alias("is_new")
    return lambda visited: (
        visited.join(edges, is_frontier_edge, "left")
        .select("walk", "depth", self_and_neighbour)
        .filter(has_node)
        .groupBy("walk", "node")
        .agg(depth, is_new)
    )


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Follow each chain to its terminal node and return (source, end, hops).

    Each source must have at most one outgoing edge. `end` and `hops` are null for chains that
    lead into a cycle. Pointer jumping doubles the distance covered per iteration, so a chain of
    n edges takes log2(n) iterations. Once an iteration resolves no new chains, all remaining
    chains must lead into cycles.
    """
    chains = write_out(
        edges.withColumns({"hops": F.lit(1).cast("long"), "ended": F.lit(False)})
    )
    newly_ended_count = 1
    while newly_ended_count:
        successors = chains.select(
            F.col("source").alias("target"),
            F.struct("target", "hops", "ended").alias("onward"),
        )
        has_ended = F.coalesce("onward.ended", F.lit(True))
        extended = chains.join(successors, "target", "left").select(
            "source",
            F.coalesce("onward.target", "target").alias("target"),
            (F.col("hops") + F.zeroifnull("onward.hops")).alias("hops"),
            has_ended.alias("ended"),
            (has_ended & ~F.col("ended")).alias("newly_ended"),
        )
        chains, newly_ended_count = _checkpoint_iteration(
            extended, F.col("newly_ended")
        )
    return chains.select(
        "source",
        F.when(F.col("ended"), F.col("target")).alias("end"),
        F.when(F.col("ended"), F.col("hops")).alias("hops"),
    )


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return (node, leader) for every node that lies on a cycle.

    Nodes share a leader if they are in the same strongly connected component. Each node is
    labelled with its minimum descendant and minimum ancestor in hash order. If the two match,
    that node is its leader. Edges between nodes with different labels cannot lie on a cycle and
    are dropped before the next iteration. The state is two rows per node, never one per node pair.
    """
    edges, remaining_count = _checkpoint_iteration(
        _trim_sources_and_sinks(edges), F.lit(True)
    )
    components = edges.toDF("node", "leader").limit(0)
    while remaining_count:
        labels = _find_min_reachable_nodes(edges)
        matched = lookup_join(
            edges, labels.toDF("source", "labels"), ["source"], "inner"
        )
        matched = lookup_join(
            matched, labels.toDF("target", "labels"), ["target", "labels"], "left_semi"
        )
        has_leader = F.col("labels.reached") == F.col("labels.reaching")
        matched, remaining_count = _checkpoint_iteration(matched, ~has_leader)
        components = components.union(
            matched.filter(has_leader).select("source", "labels.reached")
        )
        edges = matched.filter(~has_leader).select("source", "target")
    return components.distinct()


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edges or whose target has no outgoing edges."""
    sources = edges.select(F.col("source").alias("target")).distinct()
    targets = edges.select(F.col("target").alias("source")).distinct()
    edges = lookup_join(edges, sources, ["target"], "left_semi")
    return lookup_join(edges, targets, ["source"], "left_semi")


def _find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Label each node with its minimum descendant and ancestor in hash order, including itself."""
    neighbours = (
        edges.select(F.lit(True), "source", "target")
        .union(edges.select(F.lit(False), "target", "source"))
        .toDF("forward", "node", "other")
    )
    initial_label = F.struct(F.xxhash64("node").alias("rank"), "node").alias("label")
    directions = F.explode(F.lit([True, False])).alias("forward")
    labels = write_out(
        neighbours.select("node").distinct().select(directions, "node", initial_label)
    )
    min_label, changed_count = F.min("label"), 1
    while changed_count:
        # Propagate labels from each node's neighbours and from the node its label points to.
        # This pointer jumping speeds up convergence on long paths.
        lookups = neighbours.union(labels.select("forward", "node", "label.node"))
        candidates = lookups.join(
            labels.toDF("forward", "other", "label"), ["forward", "other"]
        )
        updated = (
            labels.withColumn("before", F.col("label"))
            .unionByName(candidates.drop("other"), allowMissingColumns=True)
            .groupBy("forward", "node")
            .agg(
                min_label.alias("label"),
                (min_label != F.min("before")).alias("changed"),
            )
        )
        updated, changed_count = _checkpoint_iteration(updated, F.col("changed"))
        labels = updated.drop("changed")
    label_node = F.col("label.node")
    min_descendant = F.max(F.when(F.col("forward"), label_node)).alias("reached")
    min_ancestor = F.max(F.when(~F.col("forward"), label_node)).alias("reaching")
    return labels.groupBy("node").agg(
        F.struct(min_descendant, min_ancestor).alias("labels")
    )


def _checkpoint_iteration(state: DataFrame, is_active: Column) -> tuple[DataFrame, int]:
    """Checkpoint `state` to shared storage and count the rows that require another iteration."""
    return materialize_with_metric(state, F.count_if(is_active), keep=write_out)
