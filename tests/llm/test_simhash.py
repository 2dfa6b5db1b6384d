import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_corpus, random_prose, make_dirty_documents
from tests.support import make_dataframe, to_sorted_tuples
from touchledger.llm.dedup.hamming_trie import find_hamming_edges
from touchledger.llm.dedup.simhash import group_near_duplicates


def make_clustered_fingerprints(rng: random.Random) -> list[int]:
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    perturbed = (
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for centre in centres * 150
    )
    return sorted({*perturbed, *(rng.getrandbits(64) for _ in range(300))})


@pytest.mark.parametrize(
    ("distance", "task_leaves"),
    [(0, 1000), (1, 1000), (2, 1000), (5, 1000), (2, 70), (3, 1)],
)
def test_trie_finds_each_pair_within_hamming_distance_once(
    spark, distance, task_leaves
):
    values = make_clustered_fingerprints(random.Random(distance))
    leaves_df = make_dataframe(
        spark,
        "node long, fingerprint long",
        enumerate(value - (value >> 63 << 64) for value in values),
    )
    expected = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(values), 2)
        if (x ^ y).bit_count() <= distance
    ]
    assert (
        to_sorted_tuples(
            find_hamming_edges(leaves_df, distance, task_leaves=task_leaves)
        )
        == expected
    )


def test_near_duplicates_are_grouped_transitively(spark):
    rng = random.Random(4)
    versions = [random_prose(rng, 900).split()]
    for _ in range(40):
        versions.append(list(versions[-1]))
        versions[-1][rng.randrange(900)] = "Edited"
    texts = make_edge_case_corpus(
        "TWO words", *map(" ".join, rng.sample(versions, len(versions)))
    )
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.hamming_components(fingerprints, 2)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root_id]).bit_count() > 2
        for doc_id, root_id in components.items()
    )

    groups_df = group_near_duplicates(make_dirty_documents(spark, texts)).withColumn(
        "fingerprint", F.hex("fingerprint")
    )
    assert to_sorted_tuples(groups_df) == [
        (doc_id, f"{fingerprints[doc_id]:X}", components[doc_id])
        for doc_id in sorted(texts)
    ]
