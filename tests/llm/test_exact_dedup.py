import random
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    index_by_id,
    documents,
    make_edge_case_corpus,
    make_dirty_documents,
)
from tests.support import to_sorted_tuples
from touchledger.llm.corpus import prepare_corpus_texts
from touchledger.llm.dedup.exact import (
    POLYNOMIALS,
    drop_exact_duplicates,
    group_exact_duplicates,
    compute_fingerprints,
)


def compute_expected_groups(texts: dict) -> dict:
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[text or ""].append(doc_id)
    return {
        doc_id: {"keep_id": max(ids), "group_size": len(ids)}
        for ids in ids_by_text.values()
        for doc_id in ids
    }


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 16])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    texts = make_edge_case_corpus(long_words=2000)
    for doc_id, row in index_by_id(
        compute_fingerprints(prepare_corpus_texts(documents(spark, texts)), chunk_bytes)
    ).items():
        content = (texts[doc_id] or "").encode()
        residues = [
            sum(byte * pow(base, offset, prime) for offset, byte in enumerate(content))
            % prime
            for base, prime in POLYNOMIALS
        ]
        assert list(row["fingerprint"].values()) == [len(content), *residues]


def test_groups_duplicates_of_edge_case_and_large_texts(spark):
    large_text = "0123456789" * 50_000
    texts = make_edge_case_corpus(
        large_text,
        large_text,
        large_text[:-1] + "x",
        large_text + " ",
        "ONE",
        "one ",
        *["one"] * 400,
    )
    assert index_by_id(
        group_exact_duplicates(make_dirty_documents(spark, texts))
    ) == compute_expected_groups(texts)


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    rng = random.Random(3)
    texts = {
        doc_id: "same start " + rng.choice(["abc", "bca", "cab"])
        for doc_id in range(30)
    }
    assert index_by_id(
        group_exact_duplicates(
            documents(spark, texts), chunk_bytes=4, polynomials=[(1, 7)]
        )
    ) == compute_expected_groups(texts)


def test_drops_duplicates_and_preserves_columns(spark):
    docs = make_dirty_documents(spark, {1: "a", 2: "b", 3: "a", 4: "c"})
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, None),
        (None, "a"),
        (2, "b"),
        (3, "a"),
        (4, "c"),
    ]
