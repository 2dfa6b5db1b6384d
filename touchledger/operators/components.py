"""Connected components of a graph of integer ids, in a logarithmic number of iterations.

Each iteration merges every node into its neighbour of lowest random priority, which shrinks the graph by a
constant factor regardless of topology (Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020). Before that, each task contracts its edges in chunks of bounded size, which resolves short chains
locally. Iteration stops when the remaining edges fit in one chunk.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.joins import skew_join
from touchledger.storage.folders import stored

CHUNK_EDGES = 1 << 19


def build_edges_by_key(members: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) connecting all `node`s that share a `key`, one per member rather than one per pair.

    `members` is read twice.
    """
    members = members.select("key", "node").dropna()
    hubs = (
        members.groupBy("key")
        .agg(F.min("node").alias("b"), F.max("node").alias("last"))
        .filter("b < last")
    )
    return skew_join(members, hubs, "key").select(F.col("node").alias("a"), "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` connected to another, with its `component` (the lowest node id) and `component_size`."""
    mappings: list[DataFrame] = []
    while (
        num_edges := (edges := stored(_deduplicate_edges(edges))).count()
    ) > CHUNK_EDGES:
        star_edges = stored(_build_local_stars(edges, num_edges, seed=len(mappings)))
        mappings.append(
            stored(_label_by_best_neighbour(star_edges, seed=len(mappings)))
        )
        edges = _relabel_nodes(
            _relabel_nodes(star_edges, "a", mappings[-1]), "b", mappings[-1]
        )
    labels = stored(
        _label_by_best_neighbour(
            _build_local_stars(edges, num_edges, seed=len(mappings)), seed=len(mappings)
        )
    )
    for mapping in reversed(mappings):
        labels = stored(_relabel_nodes(mapping, "label", labels))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(labels, components, "label").drop("label")


def find_local_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return each node's lowest reachable node, given edges from `edges[0]` to `edges[1]`. Runs within a task."""
    parents = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    return parents


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _build_local_stars(edges: DataFrame, num_edges: int, seed: int) -> DataFrame:
    """Contract edges into local stars. Coalesce first, as a few full chunks contract more than many small ones."""
    prioritised = edges.select(
        "a", "b", F.xxhash64("a", F.lit(seed)), F.xxhash64("b", F.lit(seed))
    )
    return prioritised.coalesce(max(math.ceil(num_edges / CHUNK_EDGES), 1)).mapInArrow(
        _contract_partition, "a long, b long"
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition in chunks of about `CHUNK_EDGES` edges to bound memory use."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= CHUNK_EDGES:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_edges(pa.Table.from_batches(buffer))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Replace the edges with one from each node to the lowest-priority node in its local component."""
    a, b, priority_a, priority_b = (column.to_numpy() for column in edges.columns)
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    priority_order = np.argsort(
        np.concatenate([priority_a, priority_b])[first_indices], kind="stable"
    )
    nodes = nodes[priority_order]
    roots = nodes[
        find_local_components(
            len(nodes), np.argsort(priority_order)[endpoints].reshape(2, -1)
        )
    ]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _label_by_best_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its lowest-priority neighbour, including itself. In star edges `b` has lower priority."""
    candidates = edges.select(F.explode(F.array("a", "b")).alias("node"), "b")
    return candidates.groupBy("node").agg(
        F.min_by("b", F.xxhash64("b", F.lit(seed))).alias("label")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = skew_join(
        df, labels.select("node", "label").toDF(column, "_label"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
