"""The insults in these tests are synthetic and not directed at anyone."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    index_by_id,
    documents,
    make_edge_case_corpus,
    random_prose,
    make_dirty_documents,
)
from tests.support import make_dataframe, records, to_sorted_tuples
from touchledger.llm.queries import table, toxicity_scores
from touchledger.llm.safety import string_kernel
from touchledger.llm.safety.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

INSULTS = ["numbskull", "blockhead", "nincompoop", "dunderhead"]
LABELS_SCHEMA = "doc_id long, toxic int"


def subsequence_weights(word: str) -> dict[str, float]:
    padded, weights = f" {word} ", {}
    for i, j, k in np.ndindex(*[len(padded)] * 3):
        if i < j < k <= i + 2 + string_kernel.MAX_SKIPPED:
            subsequence = padded[i] + padded[j] + padded[k]
            weights[subsequence] = weights.get(
                subsequence, 0
            ) + string_kernel.DECAY ** (k - i - 2)
    return weights


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Train a model on single-sentence documents, including duplicate, missing and conflicting labels."""
    rng = random.Random(11)
    texts = {
        doc_id: f"{random_prose(rng, 4)} {rng.choice(INSULTS if doc_id % 4 == 0 else ['block', 'number', 'ahead'])} you"
        for doc_id in range(600)
    }
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in texts] + [
        (0, 0),
        (1, None),
        (None, 1),
        (10**6, 1),
        (4, 1),
    ]
    return train_toxicity(
        make_dirty_documents(spark, texts),
        make_dataframe(spark, LABELS_SCHEMA, labels),
        max_documents=500,
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    words = ["idiot", "idiiot", "a", "banana", "ananas", "été", "漢字"]
    vectors = list(map(subsequence_weights, words))
    gram_matrix = np.array(
        [
            [sum(weight * b.get(key, 0) for key, weight in a.items()) for b in vectors]
            for a in vectors
        ]
    )
    expected = (
        gram_matrix / np.sqrt(np.outer(gram_matrix.diagonal(), gram_matrix.diagonal()))
    ) ** string_kernel.DEGREE
    landmarks = string_kernel.Landmarks(words)
    assert landmarks.kernel(words * 1000) == pytest.approx(
        np.tile(expected, (1000, 1)), abs=1e-6
    )
    features = landmarks.kernel(words) @ landmarks.whitening()
    assert features @ features.T == pytest.approx(expected, abs=1e-5)


def test_detects_obfuscated_insults(spark, model):
    toxic = ["NUMBSKULL", "n u m b s k u l l", "b.l.o.c.k.h.e.a.d", "block*head"]
    toxic += ["nincompoooop", "dunnderhead", "numbxskull"]
    benign = ["a number ahead", "the block", "a b c d e", "thunder"]
    texts = dict(enumerate(f"bade {phrase} you." for phrase in toxic + benign))
    scores = index_by_id(score_toxicity(documents(spark, texts), model))
    assert [
        phrase
        for doc_id, phrase in enumerate(toxic + benign)
        if scores[doc_id]["score"] >= THRESHOLD
    ] == toxic


def test_edge_case_rows_are_scored_and_filtered_independently(spark, model):
    documents_df = make_dirty_documents(
        spark, make_edge_case_corpus("You blockhead!", long_words=200_000)
    )
    scores = to_sorted_tuples(score_toxicity(documents_df, model), "score")
    assert len(scores) == documents_df.count() and all(
        0 <= score <= 1 for (score,) in scores
    )
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns and to_sorted_tuples(
        filtered_df
    ) == to_sorted_tuples(documents_df.filter("not text <=> 'You blockhead!'"))


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    assert ToxicityModel.load(spark, str(tmp_path / "model.json")) == model


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 1)], 0.75)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    documents_df = documents(spark, {1: "one", 2: "two", 3: None})
    scores_df = score_toxicity(
        documents_df,
        train_toxicity(documents_df, make_dataframe(spark, LABELS_SCHEMA, labels)),
    )
    assert [row["score"] for row in records(scores_df)] == pytest.approx([score] * 3)


def test_accuracy_on_held_out_documents(spark, large_dir):
    scored_df = (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(table(spark, large_dir, "labels"), "doc_id")
    )
    score, predicted, toxic = np.array(
        to_sorted_tuples(scored_df, "score", "predicted", "toxic")
    ).T
    assert (score[toxic == 1][:, None] > score[toxic == 0]).mean() > 0.95
    assert predicted[toxic == 1].mean() > 0.8 and predicted[toxic == 0].mean() < 0.01
