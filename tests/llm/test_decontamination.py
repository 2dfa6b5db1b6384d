import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    index_by_id,
    documents,
    make_edge_case_corpus,
    random_prose,
    make_dirty_documents,
)
from tests.support import make_dataframe, to_sorted_tuples
from touchledger.llm.safety.decontamination import (
    remove_contaminated_spans,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("hash_bits", [28, 8], ids=["roomy set", "crowded set"])
def test_matches_are_exact_despite_hash_set_false_positives(
    spark, monkeypatch, hash_bits
):
    monkeypatch.setattr("touchledger.llm.hash_sets.MAX_BITS", hash_bits)
    rng = random.Random(10)
    question = random_prose(rng, 30).split()
    null_id_text = random_prose(rng, 12)
    items = [
        (9, " ".join(question)),
        (10, " ".join(question[5:20])),
        (3, "Two, words!"),
        (3, "two words"),
        (4, "ha"),
    ]
    items += [(5, None), (6, " ?! "), (None, null_id_text), (7, "É")]
    near_misses = [
        " ".join(question[:9]),
        " ".join(question[21:]),
        "two",
        "words",
        "é",
        "two wordsmiths",
    ]
    texts = make_edge_case_corpus(
        *near_misses,
        "__".join(question[2:14]) + " x " + "\n".join(question[20:]),
        null_id_text,
        "É two_WORDS"
    )
    result = index_by_id(
        find_contamination(
            make_dirty_documents(spark, texts),
            make_dataframe(spark, BENCHMARK_SCHEMA, items),
        )
    )
    actual = {
        doc_id: (row["n_words"], row["n_hit"], row["item_ids"])
        for doc_id, row in result.items()
    }
    assert actual == brute_force.contamination(texts, items, 10)


def test_removes_contaminated_spans(spark):
    docs = documents(spark, {1: "Né. A b, C d! Kept: a b", 2: None})
    cleaned_df = remove_contaminated_spans(
        docs,
        make_dataframe(spark, "item_id string, text string", [("q", "a b c d")]),
        window_words=3,
    )
    assert to_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (1, "Né. ! Kept: a b"),
        (2, ""),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    assert to_sorted_tuples(
        find_contamination(
            documents(spark, {1: "a b"}), make_dataframe(spark, BENCHMARK_SCHEMA, [])
        )
    ) == [(1, 2, 0, [], [])]
