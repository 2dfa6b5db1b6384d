"""Self-join 64-bit fingerprints on Hamming distance using a dual-tree traversal of their binary trie.

The traversal descends through pairs of nodes and counts the bits in which their prefixes differ. A pair is
pruned, along with all leaf pairs below it, as soon as that count exceeds the maximum distance.

Two matching fingerprints differ by at most half the maximum distance in at least one 32-bit half. The join therefore
uses two tries, the second with the halves swapped, each allowing only half the distance in its dense upper 32 levels.

Spark joins traverse the top of the tries, `STRIDE` levels at a time. Once both nodes of a pair have few enough
leaves, those leaves go to a single task that finishes the traversal. Skewed regions just take more iterations.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import lengths_to_bounds, run_bounds
from touchledger.llm.corpus import Batches, materialize, iter_complete_groups
from touchledger.operators.components import find_local_components
from touchledger.operators.joins import semi_join, skew_join

STRIDE = 6
LEAVES_PER_TASK = 1 << 15
_PAIR_BATCH_SIZE = 1 << 17
_PAIR_COLUMNS = ("trie", "depth", "a", "b")


def find_hamming_edges(
    leaves_df: DataFrame,
    max_distance: int,
    spanning: bool = False,
    task_leaves: int = LEAVES_PER_TASK,
) -> DataFrame:
    """Return edges (`a`, `b`) between `node`s whose `fingerprint`s differ in at most `max_distance` bits.

    Fingerprints must be distinct. With `spanning`, each task returns only a spanning forest of its edges.
    """
    key = F.col("fingerprint")
    swapped_key = F.shiftleft(key, 32).bitwiseOR(F.shiftrightunsigned(key, 32))
    leaves_df = leaves_df.select(
        "node", F.posexplode(F.array(key, swapped_key)).alias("trie", "key")
    )
    root = F.lit(0).cast("long")
    pairs_df = (
        leaves_df.sparkSession.range(2)
        .select(F.col("id").cast("int"), root, root)
        .toDF("trie", "a", "b")
    )
    depth, task_dfs = 0, []
    while True:
        step = min(STRIDE, 64 - depth)
        depth += step
        leaves_df = leaves_df.withColumn(
            "path", F.shiftrightunsigned("key", 64 - depth)
        )
        pairs_df = materialize(
            _expand_child_pairs(pairs_df, leaves_df, step).filter(
                _within_max_distance(depth, max_distance)
            )
        )
        fits_in_task = F.greatest("a_leaves", "b_leaves") <= task_leaves
        pair_paths_df = _explode_pair_paths(
            pairs_df.filter(fits_in_task).withColumn("depth", F.lit(depth))
        )
        task_dfs.append(
            skew_join(leaves_df, pair_paths_df, ["trie", "path"]).select(
                *_PAIR_COLUMNS, "key", "node"
            )
        )
        if (pairs_df := pairs_df.filter(~fits_in_task)).isEmpty():
            break
        leaves_df = materialize(
            semi_join(leaves_df, _explode_pair_paths(pairs_df), "trie", "path")
        )
    partitioned_df = reduce(DataFrame.union, task_dfs).repartition(*_PAIR_COLUMNS)
    sorted_df = partitioned_df.sortWithinPartitions(
        *_PAIR_COLUMNS, F.col("key") < 0, "key"
    )
    return sorted_df.mapInArrow(
        partial(_search_subtries, max_distance, spanning), "a long, b long"
    )


def _expand_child_pairs(
    pairs_df: DataFrame, leaves_df: DataFrame, step: int
) -> DataFrame:
    """Return the distinct pairs of non-empty nodes `step` levels below `pairs_df`. Nodes are identified by path."""
    nodes_df = (
        leaves_df.groupBy("trie", "path")
        .count()
        .withColumn("parent", F.shiftrightunsigned("path", step))
    )
    children_df = pairs_df.select("trie", "a", "b").toDF("trie", "a_parent", "b_parent")
    for side in "ab":
        side_df = nodes_df.toDF("trie", side, f"{side}_leaves", f"{side}_parent")
        children_df = children_df.join(side_df, ["trie", f"{side}_parent"])
    return children_df.filter(
        "a_parent != b_parent or a < b or a = b and a_leaves > 1"
    ).drop("a_parent", "b_parent")


def _within_max_distance(depth: int, max_distance: int) -> Column:
    diff_bits = F.col("a").bitwiseXOR(F.col("b"))
    upper_diff_bits = F.shiftrightunsigned(diff_bits, max(depth - 32, 0))
    return (F.bit_count(upper_diff_bits) <= max_distance // 2) & (
        F.bit_count(diff_bits) <= max_distance
    )


def _explode_pair_paths(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.withColumn("path", F.explode(F.array_distinct(F.array("a", "b"))))


def _search_subtries(max_distance: int, spanning: bool, batches: Batches) -> Batches:
    for rows in iter_complete_groups(batches, *_PAIR_COLUMNS):
        keys = rows["key"].view(np.uint64)
        paths = keys >> (64 - rows["depth"]).astype(np.uint64)
        pairs, nodes = (
            run_bounds(*(rows[name] for name in _PAIR_COLUMNS), *extra)
            for extra in ([], [paths])
        )
        a = np.searchsorted(nodes, pairs[:-1])
        b = np.searchsorted(nodes, pairs[1:]) - 1
        distances = np.bitwise_count(paths[nodes[a]] ^ paths[nodes[b]])
        frontier, depths = (
            np.stack([nodes[a], nodes[a + 1], nodes[b], nodes[b + 1], distances]),
            rows["depth"][nodes[a]],
        )
        stack = [
            (int(depth), frontier[:, depths == depth]) for depth in np.unique(depths)
        ]
        matches = _traverse_pairs(keys, stack, max_distance)
        edge_batches = (
            _not_in_first_trie(keys, rows["trie"], edges, max_distance)
            for edges in matches
        )
        for a, b in (
            [_spanning_forest(rows["node"], edge_batches)]
            if spanning
            else (rows["node"][edges] for edges in edge_batches)
        ):
            yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _traverse_pairs(
    keys: np.ndarray, stack: list[tuple[int, np.ndarray]], max_distance: int
) -> Iterator[np.ndarray]:
    """Traverse the node pairs on `stack` and yield leaf pairs within the distance limits, as indices into `keys`.

    A node is a range of the sorted `keys`. A frontier has one column per pair: both ranges and their prefix distance.
    """
    while stack:
        depth, frontier = stack.pop()
        a_start, a_end, b_start, b_end, _ = frontier
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        candidates = np.stack([a_start, b_start])[
            :, is_leaf_pair & (a_start != b_start)
        ]
        diff_bits = keys[candidates[0]] ^ keys[candidates[1]]
        upper_distances = np.bitwise_count(diff_bits >> 32)
        distances = np.bitwise_count(diff_bits)
        yield candidates[
            :, (upper_distances <= max_distance // 2) & (distances <= max_distance)
        ]
        if not is_leaf_pair.all():
            children = _expand_frontier(keys, depth, frontier[:, ~is_leaf_pair])
            children = children[
                :, children[4] <= (max_distance // 2 if depth < 32 else max_distance)
            ]
            batch_starts = range(0, children.shape[1], _PAIR_BATCH_SIZE)
            stack += [
                (depth + 1, children[:, start : start + _PAIR_BATCH_SIZE])
                for start in batch_starts
            ]


def _expand_frontier(keys: np.ndarray, depth: int, frontier: np.ndarray) -> np.ndarray:
    a_start, a_end, b_start, b_end, distances = frontier
    cum_ones = lengths_to_bounds((keys >> (63 - depth) & 1).view(np.int64))
    a_split = a_end - (cum_ones[a_end] - cum_ones[a_start])
    b_split = b_end - (cum_ones[b_end] - cum_ones[b_start])
    children = np.concatenate(
        [
            np.stack([a_start, a_split, b_start, b_split, distances]),
            np.stack([a_split, a_end, b_split, b_end, distances]),
            np.stack([a_start, a_split, b_split, b_end, distances + 1]),
            np.stack([a_split, a_end, b_start, b_split, distances + 1])[
                :, a_start != b_start
            ],
        ],
        axis=1,
    )
    return children[:, (children[0] < children[1]) & (children[2] < children[3])]


def _not_in_first_trie(
    keys: np.ndarray, trie_ids: np.ndarray, edges: np.ndarray, max_distance: int
) -> np.ndarray:
    """Deduplicate across tries by dropping edges from the second trie that the first also finds."""
    lower_distances = np.bitwise_count((keys[edges[0]] ^ keys[edges[1]]) << 32)
    return edges[:, (trie_ids[edges[0]] == 0) | (lower_distances > max_distance // 2)]


def _spanning_forest(
    nodes: np.ndarray, edge_batches: Iterator[np.ndarray]
) -> np.ndarray:
    node_ids, node_idx = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(node_ids))
    for edges in filter(np.size, edge_batches):
        roots = find_local_components(len(node_ids), roots[node_idx[edges]])[roots]
    return np.stack([node_ids, node_ids[roots]])[:, node_ids != node_ids[roots]]
