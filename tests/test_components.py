import random
from itertools import pairwise

import pytest

from tests.support import make_dataframe, to_sorted_tuples
from touchledger.operators.components import (
    CHUNK_EDGES,
    connected_components,
    build_edges_by_key,
)


def flood_fill(edges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    components: dict[int, frozenset] = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    )


@pytest.mark.parametrize("chunk_edges", [CHUNK_EDGES, 100])
def test_handles_long_chains_hubs_and_duplicate_edges(
    spark, many_partitions, settings, monkeypatch, chunk_edges
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr("touchledger.operators.components.CHUNK_EDGES", chunk_edges)
    rng = random.Random(3)
    edges = [
        *pairwise(range(600)),
        *pairwise(rng.sample(range(1000, 1600), 600)),
        *((-(2**63), leaf) for leaf in range(2000, 2400)),
        *((rng.randrange(3000, 3500), rng.randrange(3000, 3500)) for _ in range(300)),
        *[(5000, 5000), (5001, 5002), (5002, 5001)],
    ]
    assert to_sorted_tuples(
        connected_components(make_dataframe(spark, "a long, b long", edges))
    ) == flood_fill(edges)


def test_shared_key_produces_one_edge_per_node(spark):
    rows = [("desk", node) for node in range(50)] + [
        ("own", 70),
        ("own", 70),
        (None, 71),
        (None, 72),
    ]
    assert to_sorted_tuples(
        build_edges_by_key(make_dataframe(spark, "key string, node long", rows))
    ) == [(node, 0) for node in range(50)]
