import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    index_by_id,
    documents,
    make_edge_case_corpus,
    spans_to_tuples,
    random_prose,
    make_dirty_documents,
)
from tests.support import records, to_sorted_tuples
from touchledger.llm.dedup.compact_windows import compact_windows
from touchledger.llm.dedup.passages import (
    SimilarityOptions,
    _find_similar_ranges,
    remove_similar_passages,
    find_similar_passages,
)


@pytest.mark.parametrize("distinct_hashes", [3, 2**32])
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(distinct_hashes):
    hashes = (
        np.random.default_rng(0).integers(distinct_hashes, size=150, dtype=np.uint64)
        << 32
    )
    min_length = 8
    text_bounds = [(0, 90), (90, 95), (99, 150)]
    windows = compact_windows(hashes, *np.array(text_bounds).T, min_length).T.tolist()
    for first, end in (
        (i, j)
        for low, high in text_bounds
        for i in range(low, high)
        for j in range(i + min_length, high + 1)
    ):
        (centre,) = (
            centre
            for start, centre, stop in windows
            if start <= first <= centre < end <= stop
        )
        assert hashes[centre] == hashes[first:end].min()
    assert len(windows) < 3 * len(hashes) / min_length


def test_finds_injected_passages_and_all_pairs_meet_similarity_threshold(spark):
    rng = random.Random(7)
    texts = {}
    injected_pairs = []
    for source_id in range(0, 600, 2):
        passage = random_prose(rng, rng.choice([50, 60, 120])).split()
        copy = list(passage)
        if source_id % 4:
            copy[rng.randrange(10, 40)] = "edited"
        texts[source_id] = " ".join(
            [random_prose(rng, 70), *passage, random_prose(rng, 30)]
        )
        texts[source_id + 1] = " ".join(
            [random_prose(rng, source_id % 90), *copy, random_prose(rng, 55)]
        )
        injected_pairs.append((source_id + 1, source_id, copy == passage))
    matches = records(find_similar_passages(documents(spark, texts)))
    for pair in matches:
        target = texts[pair["doc_id"]].encode()[pair["start"] : pair["end"]].decode()
        source = (
            texts[pair["source_id"]]
            .encode()[pair["source_start"] : pair["source_end"]]
            .decode()
        )
        assert pair["similarity"] == brute_force.jaccard(target, source) >= 0.8
        assert pair["n_words"] == len(target.split()) >= 50
    matched_pairs = {(pair["doc_id"], pair["source_id"]) for pair in matches}
    assert (
        {pair[:2] for pair in injected_pairs if pair[2]}
        <= matched_pairs
        <= {pair[:2] for pair in injected_pairs}
    )
    assert len(matched_pairs) >= 0.97 * len(injected_pairs)


def test_keeps_only_first_occurrence(spark):
    rng = random.Random(8)
    passage = random_prose(rng, 55)
    short_passage = random_prose(rng, 40)
    intra_doc_repeat = random_prose(rng, 80)
    contexts = [
        (random_prose(rng, 60) + " ", " " + random_prose(rng, 9)) for _ in range(40)
    ]
    clean_texts = [
        f"{random_prose(rng, 60)} {short_passage} {random_prose(rng, 60)}"
        for _ in range(3)
    ]
    texts = make_edge_case_corpus(
        *clean_texts, f"{intra_doc_repeat} {intra_doc_repeat}"
    )
    texts |= {
        1000 + i: prefix + passage + suffix
        for i, (prefix, suffix) in enumerate(contexts)
    }
    texts[2000] = "HA\n" * 90
    result = index_by_id(remove_similar_passages(make_dirty_documents(spark, texts)))

    expected = {doc_id: (text or "", []) for doc_id, text in texts.items()}
    expected |= {
        1000 + i: (prefix + suffix, [1000])
        for i, (prefix, suffix) in enumerate(contexts)
        if i
    }
    expected[2000] = "\n", [
        doc_id for doc_id, text in texts.items() if text == "ha " * 400
    ]
    assert {
        doc_id: (row["text"], row["source_ids"]) for doc_id, row in result.items()
    } == expected
    for doc_id, row in result.items():
        assert row["text"].encode() == brute_force.without(
            texts[doc_id], spans_to_tuples(row["spans"])
        )


def test_partial_matches_in_earlier_documents_do_not_mask_source(spark):
    rng = random.Random(9)
    passage = random_prose(rng, 60).split()
    partial_copies = {
        offset: " ".join(
            [
                random_prose(rng, 40),
                *passage[offset : offset + 20],
                random_prose(rng, 40),
            ]
        )
        for offset in range(0, 50, 10)
    }
    texts = partial_copies | {
        doc_id: " ".join([random_prose(rng, 30), *passage, random_prose(rng, 30)])
        for doc_id in (100, 101)
    }
    matches = records(find_similar_passages(documents(spark, texts)))
    assert [
        (pair["doc_id"], pair["source_id"], pair["n_words"]) for pair in matches
    ] == [(101, 100, 60)]


def test_finds_all_exact_repeats_in_shuffled_boilerplate(spark, monkeypatch):
    """Each line is frequent but below the minimum passage length. Only some pairs of lines repeat."""
    rng = random.Random(12)
    lines = [random_prose(rng, rng.randrange(26, 30)) for _ in range(25)]
    texts = {text_id: " ".join(rng.sample(lines, 3)) for text_id in range(200)}
    seen, ids_with_repeats = set(), set()
    for text_id, text in texts.items():
        shingles = set(brute_force.shingles(text.split(), 50))
        ids_with_repeats |= {text_id} if shingles & seen else set()
        seen |= shingles
    matches = to_sorted_tuples(find_similar_passages(documents(spark, texts)))
    assert {doc_id for doc_id, *_ in matches} >= ids_with_repeats > set()

    monkeypatch.setattr("touchledger.llm.dedup.passages.GROUP_WINDOWS", 2)
    assert to_sorted_tuples(find_similar_passages(documents(spark, texts))) == matches


def test_finds_repeats_when_min_hash_shingle_occurs_twice(spark):
    """Earlier documents contain each line once, so only the doubled lines reach the minimum passage length."""
    rng = random.Random(14)
    lines = [random_prose(rng, 25) for _ in range(100)]
    passages = [*lines, *(f"{line} {line}" for line in lines * 2)]
    texts = {
        doc_id: f"{random_prose(rng, 40)} {passage} {random_prose(rng, 40)}"
        for doc_id, passage in enumerate(passages)
    }
    matched_pairs = set(
        to_sorted_tuples(
            find_similar_passages(documents(spark, texts)), "doc_id", "source_id"
        )
    )
    assert matched_pairs >= {
        (source_id + 100, source_id) for source_id in range(100, 200)
    }


def test_finds_unedited_spans_in_long_edited_copy(spark):
    words = random_prose(random.Random(13), 200_000).split()
    copy = [
        "edited" if i % 200 >= 80 and i % 8 == 0 else word
        for i, word in enumerate(words)
    ]
    matches = records(
        find_similar_passages(documents(spark, {1: " ".join(words), 2: " ".join(copy)}))
    )
    assert len(matches) == 1000 and all(pair["n_words"] >= 80 for pair in matches)


def test_finds_duplicate_when_source_contains_passage_twice(spark):
    rng, texts = random.Random(15), {}
    for source_id in range(0, 80, 2):
        passage = random_prose(rng, 60)
        texts[source_id] = f"{passage} {random_prose(rng, 12)} {passage}"
        texts[source_id + 1] = (
            f"{random_prose(rng, 30)} {passage} {random_prose(rng, 30)}"
        )
    matches = to_sorted_tuples(
        find_similar_passages(documents(spark, texts)),
        "doc_id",
        "source_id",
        "n_words",
        "similarity",
    )
    assert set(matches) == {
        (source_id + 1, source_id, 60, 1.0) for source_id in range(0, 80, 2)
    }


def test_finds_near_duplicate_when_edit_is_largest_gap():
    target = np.r_[0:23, 100:105, 23:46, 105:109, 50:53]
    source = np.r_[50:53, 200:240, 0:23, 300:305, 23:46]
    assert list(_find_similar_ranges(target, source, SimilarityOptions())) == [
        (slice(0, 51), slice(43, 94), 46 / 56)
    ]


def test_finds_duplicate_when_surrounding_shingles_are_scattered_in_source():
    source = np.r_[100:400, 15:65]
    source[:300:10] = np.r_[0:15, 65:80]
    assert list(_find_similar_ranges(np.arange(80), source, SimilarityOptions())) == [
        (slice(15, 65), slice(300, 350), 1.0)
    ]


def test_edited_passages_of_frequent_lines_match_brute_force(spark, monkeypatch):
    """Each line appears on its own in several early documents, which sort first in all of its MinHash groups."""
    rng = random.Random(16)
    lines = [random_prose(rng, 27) for _ in range(8)]
    passages = lines * 5 + [f" edit{i} ".join(rng.sample(lines, 2)) for i in range(100)]
    texts = {
        i: f"{random_prose(rng, 40)} in{i} {passage} out{i} {random_prose(rng, 40)}"
        for i, passage in enumerate(passages)
    }
    expected = {}
    for doc_id in range(40, len(passages)):
        if similar_ids := [
            i
            for i in range(doc_id)
            if brute_force.jaccard(passages[doc_id], passages[i]) >= 0.8
        ]:
            expected[doc_id] = (
                similar_ids[0],
                passages[doc_id],
                brute_force.jaccard(passages[doc_id], passages[similar_ids[0]]),
            )

    def collect_matches() -> set[tuple]:
        rows = to_sorted_tuples(
            find_similar_passages(documents(spark, texts)),
            "doc_id",
            "source_id",
            "start",
            "end",
            "similarity",
        )
        return {
            (
                target_id,
                (source_id, texts[target_id].encode()[start:end].decode(), score),
            )
            for target_id, source_id, start, end, score in rows
        }

    assert len(expected) > 40 and collect_matches() == set(expected.items())
    monkeypatch.setattr("touchledger.llm.dedup.passages.GROUP_WINDOWS", 8)
    assert collect_matches() == set(expected.items())
