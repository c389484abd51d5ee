"""Graph algorithms whose iteration count is logarithmic in the path length."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    struct,
    xxhash64,
)

from lendpulse.operators.joins import lookup_join
from lendpulse.operators.rows import union_by_name
from lendpulse.session import materialize

# Finding the components of this many edges takes about 100 MB of memory.
_LINKS_PER_TASK = 250_000


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Resolve `(node, parent, weight)` rows to their roots, returning `(node, root, depth, weight)`.

    A node is a root if its parent is null, itself or unknown. The returned weight is the sum along the path,
    including both endpoints. Nodes in a cycle and their descendants get a null root, depth and weight.

    Uses pointer jumping: each node tracks the path segment it has covered and the next `parent`. Each iteration
    appends that parent's segment, doubling the length. While any pending node can reach a root, every iteration
    resolves at least one node, so an iteration without progress means that only cycles remain.
    """
    is_pending = col("parent").isNotNull()
    paths = nodes.select(
        "node",
        col("node").alias("root"),
        nullif("parent", "node").alias("parent"),
        lit(0).cast("long").alias("depth"),
        "weight",
    )
    resolved = [paths.filter(~is_pending)]
    pending = paths.filter(is_pending)
    prev_pending_count = None
    pending_count = pending.count()
    while pending_count not in (0, prev_pending_count):
        segments = union_by_name([*resolved, pending]).select(
            col("node").alias("parent"),
            struct("root", "parent", "depth", "weight").alias("above"),
        )
        paths = materialize(
            lookup_join(pending, segments, ["parent"], row_count=pending_count).select(
                "node",
                coalesce("above.root", "root").alias("root"),
                "above.parent",
                coalesce(col("depth") + col("above.depth") + 1, "depth").alias("depth"),
                coalesce(col("weight") + col("above.weight"), "weight").alias("weight"),
            )
        )
        resolved.append(paths.filter(~is_pending))
        pending = paths.filter(is_pending)
        prev_pending_count = pending_count
        pending_count = pending.count()
    return union_by_name([*resolved, pending.select("node")]).drop("parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each node in the undirected bigint edge list `(a, b)`.

    A component is identified by an arbitrary one of its nodes.

    In each iteration, every task finds the components of its own edges and picks a leader to represent each. A node
    seen by several tasks connects their leaders, and those connections are the next iteration's edges. A task holds
    whole neighborhoods and picks leaders by a reseeded hash, so the graph contracts by a constant factor each
    time. Component labels are then propagated back from the last iteration to the first.
    """
    levels, edges = [], materialize(edges)
    for seed in count():
        local_components = materialize(_find_local_components(edges, seed))
        assignments = local_components.groupBy("node").agg(
            F.min("leader").alias("component")
        )
        levels.append(assignments)
        # A node has at most one row per chunk of edges, so this join has no hot keys.
        leader_edges = local_components.join(assignments, "node").filter(
            col("leader") != col("component")
        )
        edges = materialize(
            leader_edges.select(
                col("leader").alias("a"), col("component").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break

    components = levels.pop()
    for level in reversed(levels):
        merge_map = components.select(
            col("node").alias("component"), col("component").alias("merged_into")
        )
        joined = lookup_join(level, merge_map, ["component"])
        components = materialize(
            joined.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return components


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return `(node, leader)` for the connected components within each partition of `edges`.

    The partition count scales with the edge count. A partition that is still too large is processed in chunks.
    """
    target_size = _LINKS_PER_TASK

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk = [first_batch]
            num_rows = first_batch.num_rows
            while (
                num_rows < 2 * target_size
                and (batch := next(batches, None)) is not None
            ):
                chunk.append(batch)
                num_rows += batch.num_rows
            yield label_components(chunk)

    def label_components(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_idx, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(
            np.concatenate([hash_a, hash_b])[first_idx], kind="stable"
        )
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch([nodes, nodes[parent]], names=["node", "leader"])

    bidirectional = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    # Rebalancing splits the edges of a high-degree node across partitions.
    adjacency = (
        edges.select(inline(bidirectional))
        .hint("rebalance", "a")
        .coalesce(1 + edges.count() // target_size)
    )
    hashed = adjacency.select(
        "a", "b", xxhash64(lit(seed), "a"), xxhash64(lit(seed), "b")
    )
    return hashed.toDF("a", "b", "draw_a", "draw_b").mapInArrow(
        process_partition, "node bigint, leader bigint"
    )
