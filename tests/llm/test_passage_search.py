"""Tests for passage search within a single MinHash group. All texts are synthetic, with intentional edits."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import VOCABULARY
from touchledger.llm.arrays import Texts
from touchledger.llm.dedup import passages
from touchledger.llm.dedup.passages import SimilarityOptions


def make_near_duplicates(
    rng: random.Random, words: list[str], count: int, moves: bool = False
) -> list[bytes]:
    """Generate copies with a few word substitutions, deletions or insertions. With `moves`, also rotate some."""
    copies = []
    for _ in range(count):
        copy = list(words)
        for _ in range(rng.randrange(2, 7)):
            pos = rng.randrange(len(copy))
            copy[pos : pos + 1] = rng.choice(
                [[], [rng.choice(words)], [copy[pos], rng.choice(words)]]
            )
        pivot = rng.randrange(len(copy)) if moves and rng.random() < 0.2 else 0
        copies.append(" ".join(copy[pivot:] + copy[:pivot]).encode())
    return copies


def find_pairs_with_index(texts: list[bytes], options: SimilarityOptions) -> set[tuple]:
    """Find similar passage pairs using the indexed search, treating each text as one unmatched window in a group."""
    window = {"cell": 0, "start": 0, "before": 0, "after": 0, "spans": []}
    rows = [
        window | {"doc_id": doc_id, "end": len(text), "text": text}
        for doc_id, text in enumerate(texts)
    ]
    (matches,) = passages._search_cells(options, [pa.RecordBatch.from_pylist(rows)])
    columns = "doc_id", "start", "n_words", "source_id", "source_start", "similarity"
    return set(zip(*(matches[name].to_pylist() for name in columns)))


def find_pairs_brute_force(
    texts: list[bytes], options: SimilarityOptions
) -> set[tuple]:
    """Find similar passage pairs by comparing each text with every earlier text."""
    trailing_words = options.shingle_words - 1
    pairs = set()
    shingled_docs = [
        passages._hash_shingles(Texts.of(pa.array([text])), options) for text in texts
    ]
    shingled_docs = [
        (words.starts, shingles[: len(shingles) - trailing_words])
        for words, shingles in shingled_docs
    ]
    for doc_id, (starts, target) in enumerate(shingled_docs):
        is_unmatched = np.ones(len(target), dtype=bool)
        for source_id, (source_starts, source) in enumerate(shingled_docs[:doc_id]):
            is_candidate = is_unmatched & np.isin(target, source)
            for target_range, source_range, similarity in passages._find_similar_ranges(
                target, source, options
            ):
                if is_candidate[target_range].any():
                    is_unmatched[target_range] &= ~is_candidate[target_range]
                    passage = (
                        doc_id,
                        starts[target_range.start],
                        target_range.stop - target_range.start + trailing_words,
                    )
                    pairs.add(
                        (
                            *passage,
                            source_id,
                            source_starts[source_range.start],
                            similarity,
                        )
                    )
    return pairs


@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityOptions(),
        SimilarityOptions(30, 3, 0.7),
        SimilarityOptions(20, 1, 0.9),
        SimilarityOptions(45, 8, 0.5),
    ],
)
@pytest.mark.parametrize("distinct_words", [4, 20, len(VOCABULARY)])
def test_indexed_search_matches_brute_force(likeness, distinct_words):
    rng = random.Random(distinct_words)
    texts = make_near_duplicates(
        rng,
        rng.choices(VOCABULARY[:distinct_words], k=2 * likeness.reach - 6),
        25,
        moves=True,
    )
    assert (
        find_pairs_with_index(texts, likeness)
        == find_pairs_brute_force(texts, likeness)
        > set()
    )


def test_indexed_search_avoids_all_pairs_comparison_of_near_duplicates():
    rng = random.Random(17)
    texts = make_near_duplicates(rng, rng.sample(VOCABULARY, 150), 300)
    with patch.object(
        passages, "_Comparison", wraps=passages._Comparison
    ) as comparison_spy:
        pairs = find_pairs_with_index(texts, SimilarityOptions())
    assert len(pairs) > len(texts) and comparison_spy.call_count <= 2 * len(pairs)
