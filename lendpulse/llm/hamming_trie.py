"""Link 64-bit fingerprints within a Hamming distance threshold using a binary trie self-join.

Each node represents the fingerprints that share a prefix. Node pairs are traversed together and pruned as soon as
the lower bound on their Hamming distance exceeds the threshold. Spark joins expand the top of the trie until both
subtrees of a pair fit in one task, and each task traverses the remaining levels locally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    shiftleft,
    shiftrightunsigned,
)

from lendpulse.llm.batches import Batches
from lendpulse.operators.joins import lookup_join
from lendpulse.operators.rows import union_by_name
from lendpulse.session import materialize

SUBTREE_SIZE = 1 << 17

_LEVELS_PER_PASS = 4
_PAIRS_PER_CHUNK = 1 << 16


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return edges `(a, b)` over distinct bigint `fingerprint` values, with the same connectivity as all near pairs.

    Two values are near if their Hamming distance is at most `max_distance`. Each task loads two subtrees of up to
    `subtree_size` values at a time and emits a spanning forest instead of every near pair.
    """
    spark = fingerprints.sparkSession
    pairs = spark.range(1, numPartitions=1).select(
        col("id").alias("a"), col("id").alias("b")
    )
    values = fingerprints.select("fingerprint")
    subtree_pair_dfs = []
    for depth in range(_LEVELS_PER_PASS, 65, _LEVELS_PER_PASS):
        members = values.withColumn(
            "node", shiftrightunsigned("fingerprint", 64 - depth)
        )
        node_sizes = members.groupBy("node").agg(count("*").alias("value"))
        pair_sizes = materialize(
            _join_node_values(_expand_child_pairs(pairs, max_distance), node_sizes)
        )
        fits_in_task = greatest("of_a", "of_b") <= subtree_size
        ready = pair_sizes.filter(fits_in_task).select("a", "b")
        pairs = pair_sizes.filter(~fits_in_task).select("a", "b")
        ready_count, oversized_count = pair_sizes.agg(
            count_if(fits_in_task), count_if(~fits_in_task)
        ).first()
        if ready_count or not oversized_count:
            subtrees = (
                _filter_subtree_members(members, ready) if oversized_count else members
            )
            subtree_pair_dfs.append(
                _join_node_values(
                    ready,
                    subtrees.groupBy("node").agg(
                        collect_list("fingerprint").alias("value")
                    ),
                )
            )
        if not oversized_count:
            break
        if ready_count:
            values = materialize(_filter_subtree_members(members, pairs).drop("node"))
    return union_by_name(subtree_pair_dfs).mapInArrow(
        lambda batches: _link_subtrees(batches, max_distance), "a bigint, b bigint"
    )


def _expand_child_pairs(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Expand node pairs by one pass into the unique descendant pairs whose prefixes are within `max_distance`."""

    def explode_children(node_col: str) -> Column:
        first_child = shiftleft(node_col, _LEVELS_PER_PASS)
        return explode(
            array(*(first_child + offset for offset in range(1 << _LEVELS_PER_PASS)))
        )

    expanded = pairs.withColumn("is_self", col("a") == col("b"))
    expanded = expanded.withColumn("a", explode_children("a")).withColumn(
        "b", explode_children("b")
    )
    is_near = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    return expanded.filter(is_near & ~(col("is_self") & (col("a") > col("b")))).drop(
        "is_self"
    )


def _join_node_values(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each node's `value` onto the pairs as `of_a` and `of_b`, dropping pairs with an unmatched node."""
    for side in ("a", "b"):
        pairs = pairs.join(
            nodes.select(col("node").alias(side), col("value").alias(f"of_{side}")),
            side,
        )
    return pairs


def _filter_subtree_members(members: DataFrame, pairs: DataFrame) -> DataFrame:
    nodes = pairs.select(explode(array("a", "b")).alias("node")).distinct()
    return lookup_join(members, nodes, ["node"], "left_semi")


def _link_subtrees(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        for a, b, values_a, values_b in zip(
            *batch.select(["a", "b", "of_a", "of_b"]).columns, strict=True
        ):
            sides = [
                side.values.to_numpy()
                for side in ([values_a] if a == b else [values_a, values_b])
            ]
            values = np.sort(np.concatenate(sides).view(np.uint64))
            roots = _label_connected_components(
                len(values), find_near_pairs(values, max_distance, across_root=a != b)
            )
            non_roots = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.record_batch(
                {
                    "a": values[non_roots].view(np.int64),
                    "b": values[roots[non_roots]].view(np.int64),
                }
            )


def find_near_pairs(
    values: np.ndarray, max_distance: int, across_root: bool = False
) -> Iterator[np.ndarray]:
    """Yield the near pairs among sorted, distinct unsigned values as index arrays of shape `(2, n)`.

    With `across_root`, yield only pairs that span the root's two subtrees. Every pair of leaves is split between the
    children of its lowest common ancestor, so the traversal starts from sibling pairs.
    """
    starts, sizes, left_child, and_mask, or_mask = _build_compressed_trie(values)
    siblings = left_child[sizes > 1][: 1 if across_root else None]
    pending = [np.stack([siblings, siblings + 1])]
    while pending:
        pairs = pending.pop()
        if pairs.shape[1] > _PAIRS_PER_CHUNK:
            pending += np.array_split(pairs, 2, axis=1)
            continue
        a, b = pairs
        differing_bits = (and_mask[a] & ~or_mask[b]) | (and_mask[b] & ~or_mask[a])
        a, b = pairs.compress(np.bitwise_count(differing_bits) <= max_distance, axis=1)
        larger = np.where(sizes[a] >= sizes[b], a, b)
        smaller = a + b - larger
        has_children = sizes[larger] > 1
        if not has_children.all():
            yield starts[np.stack([a[~has_children], b[~has_children]])]
        if has_children.any():
            child = left_child[larger[has_children]]
            other = smaller[has_children]
            pending.append(
                np.stack([np.concatenate([child, child + 1]), np.tile(other, 2)])
            )


def _build_compressed_trie(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build a path-compressed binary trie in breadth-first order.

    Returns per-node arrays: start index, value count, left child index (the right child follows it), and the bitwise
    AND and OR of the node's values. The bits on which the two masks agree include the common prefix.
    """
    levels, node_count = [], 0
    starts = np.array([0])
    ends = np.array([len(values)])
    padded = np.append(values, np.uint64(0))
    while len(starts):
        spans = np.column_stack([starts, ends]).ravel()
        and_mask, or_mask = (
            ufunc.reduceat(padded, spans)[::2]
            for ufunc in (np.bitwise_and, np.bitwise_or)
        )
        has_children = ends - starts > 1
        node_count = node_count + len(starts)
        levels.append(
            (
                starts,
                ends - starts,
                node_count + 2 * (np.cumsum(has_children) - 1),
                and_mask,
                or_mask,
            )
        )
        suffix_mask = (and_mask ^ or_mask)[has_children]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> np.uint64(shift)
        starts = starts[has_children]
        ends = ends[has_children]
        splits = np.searchsorted(
            values, values[starts] | (suffix_mask >> np.uint64(1)), "right"
        )
        starts = np.column_stack([starts, splits]).ravel()
        ends = np.column_stack([splits, ends]).ravel()
    return tuple(np.concatenate(column) for column in zip(*levels, strict=True))


def _label_connected_components(
    node_count: int, edge_chunks: Iterator[np.ndarray]
) -> np.ndarray:
    """Label each of `node_count` nodes with the smallest index in its connected component."""
    parents = np.arange(node_count)
    for edges in edge_chunks:
        while (edges := parents[edges][:, parents[edges[0]] != parents[edges[1]]]).size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
    return parents
