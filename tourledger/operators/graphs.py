"""Graph algorithms implemented as iterative joins.

Every loop checkpoints its state to shared storage, which truncates lineage and lets a job
survive executor loss. High-degree nodes are handled by map-side aggregation and splittable joins.
For connected components, each task first resolves the components of its local edges, similar to
a partial aggregation. This reduces the number of iterations and does not affect correctness.
"""

import math
from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourledger.operators.joins import broadcast_if_small, lookup, shuffled, union_all
from tourledger.scratch import checkpoint, checkpoint_and_count

# Maximum number of Arrow batches of edges a task holds in memory, regardless of partition size.
_BATCHES_PER_BLOCK = 100

# As the graph shrinks, edges are coalesced into fewer partitions so each task can merge more nodes locally.
_EDGES_PER_TASK = 250_000

# Approximate maximum size of a node's group list. Larger lists are split into buckets.
_GROUPS_PER_LIST = 10_000


def explode_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array column into element pairs (`a`, `b`), where `a` precedes `b` in the array.

    Use this for results defined per pair. Pairs are only generated within a single row's array.
    """
    remaining = F.slice(array_col, F.col("position") + 2, F.size(array_col))
    return (
        df.select("*", F.posexplode_outer(array_col).alias("position", "a"))
        .withColumn("b", F.explode(remaining))
        .drop(array_col, "position")
    )


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge (a, b) into two directed edges (node, neighbour), preserving other columns."""
    return edges.select(
        "*", F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    ).drop("a", "b")


class _EdgeBlock:
    """A task-local block of edges (node, neighbour), with endpoints encoded as zero-based indices."""

    def __init__(self, batches: tuple[pa.RecordBatch, ...]):
        self.links = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            self.links["node"].chunks + self.links["neighbour"].chunks
        ).dictionary_encode()
        self.nodes = endpoints.dictionary
        self.tails, self.heads = np.split(endpoints.indices.to_numpy(), 2)


def _propagate_min_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Propagate minimum labels along edges from `src` to `dst` until convergence."""
    labels, src_order = labels.copy(), np.argsort(src)
    offsets = np.searchsorted(src[src_order], np.arange(len(labels) + 1))
    active = np.arange(len(labels))
    while active.size:
        degrees = offsets[active + 1] - offsets[active]
        edge_indices = np.repeat(
            offsets[active + 1] - np.cumsum(degrees), degrees
        ) + np.arange(degrees.sum())
        targets = dst[src_order[edge_indices]]
        candidate_labels = np.repeat(labels[active], degrees)
        active = np.unique(targets[candidate_labels < labels[targets]])
        np.minimum.at(labels, targets, candidate_labels)
    return labels


def _find_block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to its `root`, the node with the lowest hash in its block-local component."""
    for block in map(_EdgeBlock, batched(batches, _BATCHES_PER_BLOCK)):
        hashes = np.empty(len(block.nodes), np.int64)
        hashes[block.tails], hashes[block.heads] = (
            block.links["node_draw"],
            block.links["neighbour_draw"],
        )
        hash_order = np.argsort(hashes)
        src = np.append(block.tails, block.heads)
        dst = np.append(block.heads, block.tails)
        min_labels = _propagate_min_labels(np.argsort(hash_order), src, dst)
        yield pa.record_batch(
            {"node": block.nodes, "root": block.nodes.take(hash_order[min_labels])}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (a, b) with a representative node as its `component`, ignoring self-loops.

    Uses randomized contraction: each iteration merges every node into the first locally reachable node in
    a new pseudo-random order. This shrinks any graph, including long chains, by a constant factor on average
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    root_schema = edges.select("a", "b").toDF("node", "root").schema.toNullable()
    components = edges.select("a", "b").toDF("node", "component").limit(0)
    mappings = []
    for step in map(F.lit, count()):
        distinct_edges = (
            edges.filter("a != b")
            .select(F.least("a", "b"), F.greatest("a", "b"))
            .distinct()
        )
        current_edges, edge_count = checkpoint_and_count(
            distinct_edges.toDF("node", "neighbour")
        )
        if not edge_count:
            break
        coalesced = current_edges.coalesce(math.ceil(edge_count / _EDGES_PER_TASK))
        hashed = coalesced.withColumns(
            {f"{name}_draw": F.xxhash64(step, name) for name in current_edges.columns}
        )
        roots = checkpoint(hashed.mapInArrow(_find_block_roots, root_schema))
        mapping = checkpoint(
            roots.groupBy("node").agg(
                F.min_by("root", F.xxhash64(step, "root")).alias("target")
            )
        )
        mappings.append(mapping)
        edges = roots.join(shuffled(mapping.toDF("node", "a")), "node").join(
            shuffled(mapping.toDF("root", "b")), "root"
        )

    # Compose the mappings in reverse, from the smallest graph to the largest, to keep the total work linear.
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping,
            shuffled(components.toDF("target", "component")),
            ["target"],
            "left",
        )
        components = resolved.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return components


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the nearest `source` and its distance in `hops` for each node reachable over edges (a, b).

    Runs a multi-source breadth-first search with no depth limit, breaking ties by the smallest source.
    Each layer is written once and only its edges are expanded. These lead back at most one layer,
    so older layers are not read when excluding visited nodes.
    """
    adjacency = checkpoint(to_bidirectional_edges(edges))
    layers = []
    messages = sources.withColumn("source", F.col("node"))
    for hops in count():
        reached = messages.groupBy("node").agg(
            F.lit(hops).cast("bigint").alias("hops"), F.min("source").alias("source")
        )
        unvisited = (
            reached.join(union_all(layers[-2:]), "node", "left_anti")
            if layers
            else reached
        )
        frontier, frontier_size = checkpoint_and_count(unvisited)
        layers.append(frontier)
        if not frontier_size:
            return union_all(layers)
        frontier_edges = adjacency.join(
            broadcast_if_small(frontier, frontier_size), "node"
        )
        messages = frontier_edges.select(F.col("neighbour").alias("node"), "source")


def group_pagerank(
    memberships: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank, where an edge's weight is the number of groups its two nodes share.

    Expects distinct (group_id, node) rows, with each group small enough to fit in one row's array.
    Returns (node, total_weight, score) for nodes with at least one edge. Pairs are never materialized:
    a node receives its group's total contribution minus its own, so a group of n members costs
    n rows instead of n squared. Scores are never collected to the driver.
    """
    group_window = Window.partitionBy("group_id")
    contrib = F.col("share")
    weight = F.col("total_weight")
    connected = checkpoint(
        memberships.withColumn("ties", F.count("*").over(group_window) - 1).filter(
            "ties > 0"
        )
    )
    weights = connected.groupBy("node").agg(F.sum("ties").alias("total_weight"))
    nodes, node_count = checkpoint_and_count(
        weights.withColumn("node_no", F.monotonically_increasing_id())
    )
    # Build each node's group list once, so an iteration joins one row per node, or a few for a high-degree node.
    bucket_key = ["node_no", "list_no"]
    bucket_count = F.ceil(weight / _GROUPS_PER_LIST)
    group_lists = (
        connected.join(shuffled(nodes), "node")
        .groupBy(
            "node_no", F.pmod(F.xxhash64("group_id"), bucket_count).alias("list_no")
        )
        .agg(F.collect_list("group_id").alias("groups"))
        .repartition(max(connected.rdd.getNumPartitions(), 1), *bucket_key)
        .sortWithinPartitions(*bucket_key)
        .persist()
    )

    # Scores are scaled by the node count; `share` is a node's contribution per unit of edge weight.
    contribs = nodes.select("node_no", weight, (1 / weight).alias("share"))
    received = (F.sum(contrib).over(group_window) - contrib).alias("received")
    next_contrib = ((1 - damping + damping * F.sum("received")) / weight).alias("share")
    try:
        for _ in range(iterations):
            per_bucket = contribs.withColumn(
                "list_no", F.explode(F.sequence(F.lit(0), bucket_count - 1))
            )
            sent = group_lists.join(shuffled(per_bucket), bucket_key).withColumn(
                "group_id", F.explode("groups")
            )
            contribs = checkpoint(
                sent.select("node_no", weight, received)
                .groupBy("node_no", weight)
                .agg(next_contrib)
            )
    finally:
        group_lists.unpersist()
    node_contribs = nodes.select("node", "node_no").join(shuffled(contribs), "node_no")
    return node_contribs.select(
        "node", weight, (contrib * weight / max(node_count, 1)).alias("score")
    )
