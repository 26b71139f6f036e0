"""Exact Hamming-distance self-join using a hierarchical index in Gray code order (Tang et al., 2015).

Each index node covers a range of fingerprints sorted by Gray rank, and stores their common bits as a mask and a
pattern. Masks only gain bits with depth, so the lower bound on the distance between two nodes never decreases.
Once it exceeds the threshold, all pairs under those nodes are pruned.

The upper levels are DataFrames, traversed with joins until every node is a shard small enough for one task,
regardless of skew. Each remaining candidate pair of shards is then searched down to single fingerprints in a task.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    lpad,
    shiftrightunsigned,
    struct,
    substring,
)

from tapcast.llm.corpus import materialize
from tapcast.operators.layout import join_lookup, repartition_by_keys

SHARD_SIZE = 1 << 16
_SHIFTS = (1, 2, 4, 8, 16, 32)
_PAIRS_PER_STEP = 1 << 15


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (node, other) with the same connected components as all `fingerprint` pairs within `max_distance`.

    Each task emits only a spanning forest of the pairs it finds, which keeps the output small for dense clusters.
    """

    def build_spanning_forest(shards: pa.Table) -> pa.Table:
        tree = _build_tree(
            shards["members"].combine_chunks().flatten().to_numpy().view(np.uint64)
        )
        # Two shards cover disjoint ranges, so they are the two children of the root.
        start_nodes = (0, 0) if len(shards) == 1 else (1, 2)
        roots = np.arange(len(tree.values))
        for left, right in _iter_close_pairs(tree, *start_nodes, max_distance):
            _union_components(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        values = tree.values.view(np.int64)
        return pa.table({"node": values[non_roots], "other": values[roots[non_roots]]})

    shards, pairs = plan_shard_pairs(fingerprints, max_distance, shard_size)
    paired_shards = pairs.withColumn(
        "node", explode(array_distinct(array("left", "right")))
    ).join(shards, "node")
    return (
        repartition_by_keys(paired_shards, ["left", "right"])
        .groupBy("left", "right")
        .applyInArrow(build_spanning_forest, "node long, other long")
    )


def plan_shard_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shards (node, members) and the candidate shard pairs (left, right) that remain after pruning.

    A node's id is the hexadecimal prefix of its Gray ranks, so it has at most 16 children.
    """
    ranked = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("rank", col("fingerprint"))
    )
    for shift in _SHIFTS:
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    unassigned = materialize(ranked.withColumn("rank", lpad(F.hex("rank"), 16, "0")))
    pairs = materialize(fingerprints.sparkSession.sql("SELECT '' AS left, '' AS right"))
    assigned, shard_nodes = [], []
    for depth in count(1):
        members = unassigned.select(
            "fingerprint", "rank", substring("rank", 1, depth).alias("node")
        )
        nodes = materialize(
            members.groupBy("node").agg(
                bitwise_not(
                    bit_and("fingerprint").bitwiseXOR(bit_or("fingerprint"))
                ).alias("mask"),
                bit_and("fingerprint").alias("pattern"),
                (F.count("*") <= max(shard_size, 1)).alias("fits"),
            )
        )
        children = nodes.withColumn("parent", substring("node", 1, depth - 1))
        pairs = materialize(
            _expand_child_pairs(
                pairs, reduce(DataFrame.union, shard_nodes, children), max_distance
            )
        )
        if nodes.filter("NOT fits").isEmpty():
            members = reduce(
                DataFrame.union, assigned, members.select("node", "fingerprint")
            )
            return (
                members.groupBy("node").agg(
                    collect_list("fingerprint").alias("members")
                ),
                pairs,
            )
        members = materialize(
            join_lookup(members, nodes.select("node", "fits"), ["node"], "inner")
        )
        assigned.append(members.filter("fits").select("node", "fingerprint"))
        shard_nodes.append(nodes.filter("fits").withColumn("parent", col("node")))
        unassigned = members.filter("NOT fits")


def _expand_child_pairs(
    pairs: DataFrame, children: DataFrame, max_distance: int
) -> DataFrame:
    for side in ("left", "right"):
        side_children = children.select(
            col("parent").alias(side), struct("node", "mask", "pattern").alias(side[0])
        )
        pairs = pairs.join(side_children, side)
    min_distance = bit_count(expr("(l.pattern ^ r.pattern) & l.mask & r.mask"))
    candidates = pairs.filter(
        (col("l.node") <= col("r.node")) & (min_distance <= max_distance)
    )
    return candidates.select(col("l.node").alias("left"), col("r.node").alias("right"))


class _Tree(NamedTuple):
    """A binary tree in which node `n` covers `values[low[n]:high[n]]`, with children `child[n]` and `child[n] + 1`."""

    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    child: np.ndarray
    mask: np.ndarray


def _build_tree(fingerprints: np.ndarray) -> _Tree:
    """Sort distinct fingerprints by Gray rank, and split each range at the highest bit where its ranks differ."""
    ranks = np.sort(
        reduce(lambda bits, shift: bits ^ bits >> shift, _SHIFTS, fingerprints)
    )
    values = ranks ^ ranks >> 1
    bit_flips = np.append(values[:-1] ^ values[1:], np.uint64(0))
    levels = []
    low = np.array([0])
    high = np.array([len(ranks)])
    while len(low):
        is_internal = high - low > 1
        varying_bits = np.bitwise_or.reduceat(
            bit_flips, np.column_stack([low, high - 1]).ravel()
        )[::2]
        levels.append((low, high, ~np.where(is_internal, varying_bits, np.uint64(0))))
        low, high = low[is_internal], high[is_internal]
        suffix_mask = (
            reduce(
                lambda bits, shift: bits | bits >> shift,
                _SHIFTS,
                ranks[low] ^ ranks[high - 1],
            )
            >> 1
        )
        split = np.searchsorted(ranks, ranks[high - 1] & ~suffix_mask)
        low = np.column_stack([low, split]).ravel()
        high = np.column_stack([split, high]).ravel()
    low, high, mask = map(np.concatenate, zip(*levels))
    return _Tree(values, low, high, 2 * np.cumsum(high - low > 1) - 1, mask)


def _iter_close_pairs(
    tree: _Tree, left: int, right: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within `max_distance` under two nodes, depth first in bounded batches."""
    pattern = tree.values[tree.low]
    size = tree.high - tree.low
    stack = [(np.array([left]), np.array([right]))]
    while stack:
        left, right = stack.pop()
        min_distance = np.bitwise_count(
            (pattern[left] ^ pattern[right]) & tree.mask[left] & tree.mask[right]
        )
        is_candidate = (min_distance <= max_distance) & (
            tree.low[left] < tree.high[right] - 1
        )
        left = left[is_candidate]
        right = right[is_candidate]
        expand_left = size[left] > size[right]
        expand_right = ~expand_left & (size[right] > 1)
        is_leaf_pair = ~(expand_left | expand_right)
        if is_leaf_pair.any():
            yield tree.low[left[is_leaf_pair]], tree.low[right[is_leaf_pair]]
        child_of_left = tree.child[left[expand_left]]
        child_of_right = tree.child[right[expand_right]]
        left = np.concatenate(
            [child_of_left, child_of_left + 1, left[expand_right], left[expand_right]]
        )
        right = np.concatenate(
            [right[expand_left], right[expand_left], child_of_right, child_of_right + 1]
        )
        for start in range(0, len(left), _PAIRS_PER_STEP):
            stack.append(
                (
                    left[start : start + _PAIRS_PER_STEP],
                    right[start : start + _PAIRS_PER_STEP],
                )
            )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each pair in place, so `roots` maps every node to its component's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
