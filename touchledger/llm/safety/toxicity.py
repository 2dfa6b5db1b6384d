"""Toxicity classifier based on a sentence-level SVM with a subsequence string kernel.

The kernel between two sentences is the sum of their word kernels (see `string_kernel`). It is approximated with
a few hundred landmark words (the Nyström method), so the SVM is linear in a sentence's similarity to the
landmarks, and each distinct word's contribution to the margin is computed only once.

Labels are per document. All sentences in a non-toxic document are negatives. A toxic document has at least one
toxic sentence, which is inferred during training (Andrews et al., "Support vector machines for multiple-instance
learning", NIPS 2002). A table of individually labelled sentences is the simplest special case.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.llm.arrays import (
    MemoizedArrayFunction,
    Texts,
    lengths_to_bounds,
    flatten_lists,
    list_array,
    segment_ids,
    ranges,
    run_bounds,
)
from touchledger.llm.corpus import (
    Batches,
    prepare_corpus_texts,
    only,
    materialize,
    iter_text_chunks,
    to_valid_utf8,
)
from touchledger.llm.safety.sentences import Sentences
from touchledger.llm.safety.solvers import fit_calibration, fit_linear_svm, logistic
from touchledger.llm.safety.string_kernel import Landmarks
from touchledger.storage.folders import write_json_atomically, read_json

THRESHOLD = 0.7
MAX_DOCUMENTS = 10_000
NUM_LANDMARKS = 384

# Maximum number of landmark candidates, and of training sentences, taken from each document.
_CANDIDATES_PER_DOCUMENT = 3
_MAX_LANDMARK_BYTES = 64
_MAX_INFORMATIVE_WORDS = 20_000
_SVM_COST = 1.0
_OBFUSCATION_COST = 0.5
_RELABEL_ITERATIONS = 2
# Clip margins at this value so that explicit insults do not push the decision threshold above obfuscated ones.
_CONFIDENT_MARGIN = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. A sentence's margin is `bias` plus the weighted sum of its landmark kernel values.

    A text's score is a logistic function of its maximum margin and the mean of its top 10% of margins.
    `calibration` holds the two coefficients and the intercept.
    """

    landmarks: list[str]
    weights: list[float]
    bias: float
    calibration: list[float]

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score in [0, 1]. Nulls and texts without words are scored as one empty sentence."""

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            word_scorer = _make_word_scorer(self.landmarks, self.weights)
            for batch in batches:
                yield pa.array(
                    logistic(
                        _compute_calibration_features(self, word_scorer, batch)
                        @ self.calibration
                    )
                )

        return scores(to_valid_utf8(text))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json_atomically(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(**read_json(spark, path))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    num_landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Train a model from `labels` (`doc_id`, `toxic` 0 or 1) on at most `max_documents`, sampled by id hash.

    Landmark selection and kernel computation run in Spark. At most 3 x `max_documents` x `num_landmarks` values
    are collected to the driver for the solver.

    Null labels and labels without a matching document are ignored, and conflicting labels resolve to toxic.
    If either class has no words, there is nothing to learn and the model scores every text with the smoothed
    fraction of toxic labels.
    """
    sample = materialize(_sample_labelled_documents(documents, labels, max_documents))
    cues, hard_negatives = _choose_landmarks(sample, num_landmarks)
    if not cues or not hard_negatives:
        toxic, total = sample.agg(F.count_if("toxic"), F.count("*")).first()
        return ToxicityModel(
            [], [], 0.0, [0.0, 0.0, float(np.log((toxic + 1) / (total - toxic + 1)))]
        )

    kernel = Landmarks([*cues, *hard_negatives])
    model = _fit_classifier(
        kernel,
        cues,
        *_collect_features(sample, partial(_select_candidate_sentences, kernel, cues)),
    )
    features, _, toxic = _collect_features(
        sample, partial(_build_calibration_batches, model)
    )
    return replace(model, calibration=fit_calibration(features, toxic).tolist())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and toxicity `score`, which depends only on the text.

    Rows are scored independently without a shuffle, so duplicates and rows without an id are scored too. Null and
    empty texts are scored as an empty sentence. Texts are never truncated. Extra columns are ignored, and empty
    input produces empty output.
    """
    return only(documents, "doc_id", "text").select(
        "doc_id", model.score("text").alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring below `threshold`, with all columns. Rows are scored independently, with or without an id."""
    return documents.filter(model.score("text") < threshold)


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    texts = prepare_corpus_texts(documents, valid=True)
    doc_labels = (
        only(labels, "doc_id", "toxic")
        .dropna()
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    )
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    ).join(texts, "doc_id", "left_semi")
    sampled_labels = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return texts.join(F.broadcast(sampled_labels), "doc_id").hint("rebalance")


def _choose_landmarks(
    sample: DataFrame, num_landmarks: int
) -> tuple[dict[str, float], list[str]]:
    """Return toxicity *cues* with their scores, and *hard negatives*: the non-toxic words most similar to them.

    A word's score is the Wilson lower bound of the toxic fraction of documents containing it. Each toxic document
    contributes only its top-scoring words, so a heavily duplicated document cannot dominate the selection.
    """
    occurrences = sample.mapInArrow(
        _extract_distinct_words, "doc_id long, toxic boolean, word string"
    )
    occurrences = occurrences.filter(F.octet_length("word") <= _MAX_LANDMARK_BYTES)
    counts = materialize(
        occurrences.groupBy("word").agg(
            F.count_if("toxic").alias("hits"), F.count("*").alias("n")
        )
    )
    wilson_bound = F.expr(
        "(hits + 2 - 2 * sqrt(hits * (n - hits) / n + 1)) / (n + 4)"
    ).alias("bound")
    informative_words = counts.filter("2 * hits > n").select("word", wilson_bound)
    informative_words = informative_words.orderBy(F.desc("bound"), "word").limit(
        _MAX_INFORMATIVE_WORDS
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("bound"), "word")
    )
    candidates = (
        occurrences.filter("toxic")
        .join(F.broadcast(informative_words), "word")
        .withColumn("place", rank)
    )
    score = F.sum(F.expr("bound / place")).alias("merit")
    cue_scores = (
        candidates.filter(F.col("place") <= _CANDIDATES_PER_DOCUMENT)
        .groupBy("word", "bound")
        .agg(score)
    )
    if not (
        cues := {
            row.word: row.bound
            for row in _take_top_words(cue_scores, num_landmarks // 2)
        }
    ):
        return {}, []
    negative_scores = counts.filter("2 * hits <= n").mapInArrow(
        partial(_score_hard_negatives, list(cues)), "word string, merit double"
    )
    return cues, [
        row.word for row in _take_top_words(negative_scores, num_landmarks - len(cues))
    ]


def _take_top_words(words: DataFrame, limit: int) -> list[Row]:
    return words.orderBy(F.desc(F.round("merit", 6)), "word").take(limit)


def _collect_features(
    sample: DataFrame, feature_fn: Callable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply `feature_fn` to the sample and collect the feature matrix, document bounds and labels in `doc_id` order."""
    table = (
        sample.mapInArrow(feature_fn, "doc_id long, toxic boolean, values array<float>")
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = flatten_lists(table["values"].combine_chunks())[1].reshape(len(table), -1)
    return matrix, run_bounds(table["doc_id"].to_numpy()), table["toxic"].to_numpy()


def _fit_classifier(
    kernel: Landmarks,
    cues: dict[str, float],
    kernel_matrix: np.ndarray,
    doc_bounds: np.ndarray,
    is_toxic: np.ndarray,
) -> ToxicityModel:
    """Fit the multiple-instance SVM, reselecting positive sentences by their margins after each iteration.

    The initial positives are each toxic document's top-ranked sentence and those with a high-confidence cue. The
    final fit is augmented with single-character insertions into recurring cues that score as toxic on their own.
    """
    whitening = kernel.whitening().astype(np.float32)

    def build_features(kernel_rows: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [kernel_rows @ whitening, np.ones(len(kernel_rows), dtype=np.float32)]
        )

    features = build_features(kernel_matrix)
    has_cue = kernel_matrix[:, : len(cues)] > 0.999
    train_mask = ~is_toxic | has_cue[:, np.array(list(cues.values())) >= 0.5].any(
        axis=1
    )
    train_mask[doc_bounds[:-1]] = True
    for _ in range(_RELABEL_ITERATIONS):
        weights = fit_linear_svm(features, is_toxic, _SVM_COST * train_mask)
        margins = features @ weights
        train_mask = (
            ~is_toxic
            | (margins > 0)
            | (
                margins
                == np.maximum.reduceat(margins, doc_bounds[:-1])[
                    segment_ids(doc_bounds)
                ]
            )
        )

    cue_counts = has_cue[is_toxic & train_mask].sum(axis=0) * (
        build_features(kernel.kernel(list(cues))) @ weights > 0
    )
    obfuscations = {
        word: count / len(cue)
        for cue, count in zip(cues, cue_counts)
        if count > 1
        for word in _generate_obfuscations(cue)
    }
    features = np.concatenate(
        [features, build_features(kernel.kernel(list(obfuscations)))]
    )
    costs = np.append(
        train_mask, _OBFUSCATION_COST * np.array(list(obfuscations.values()))
    )
    weights = fit_linear_svm(
        features, np.append(is_toxic, [True] * len(obfuscations)), _SVM_COST * costs
    )
    return ToxicityModel(
        kernel.words, (whitening @ weights[:-1]).tolist(), float(weights[-1]), []
    )


def _generate_obfuscations(word: str) -> Iterator[str]:
    return (
        word[:i] + char + word[i:]
        for i in range(1, len(word))
        for char in ("?", word[i])
    )


def _make_word_scorer(
    landmarks: list[str], weights: list[float]
) -> MemoizedArrayFunction:
    """Build a memoized function from words to the weighted sums of their landmark kernels. Call inside a task."""
    kernel, weights = Landmarks(landmarks or ["?"]), np.array(weights or [0.0])

    def score_words(words: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        block @ weights
                        for block in kernel.kernel_blocks(_to_string_list(words))
                    ),
                ]
            )
        )

    return MemoizedArrayFunction(score_words)


def _compute_calibration_features(
    model: ToxicityModel, word_scorer: MemoizedArrayFunction, column: pa.Array
) -> np.ndarray:
    """Return each text's maximum margin, the mean of its top 10% of margins, and a constant 1 for the intercept."""
    features = np.tile([model.bias, model.bias, 1], (len(column), 1))
    for rows, texts in Texts.of(column).chunks():
        sentences = Sentences.of(texts)
        scores = np.minimum(
            sentences.sums(word_scorer(sentences.words).to_numpy()),
            _CONFIDENT_MARGIN - model.bias,
        )
        order, text_ids, ranks = _rank_sentences(sentences, scores)
        for feature_index, top_k in enumerate(
            [np.ones(len(texts)), np.ceil(np.diff(sentences.bounds) / 10)]
        ):
            weights = (ranks < top_k[text_ids]) / top_k[text_ids]
            features[rows, feature_index] += np.bincount(
                text_ids, scores[order] * weights, len(texts)
            )
    return features


def _rank_sentences(
    sentences: Sentences, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sentence indices sorted by text and descending score, plus each one's text index and rank in that text."""
    text_ids = segment_ids(sentences.bounds)
    return (
        np.lexsort([-scores.round(6), text_ids]),
        text_ids,
        np.arange(len(text_ids)) - sentences.bounds[text_ids],
    )


def _build_calibration_batches(model: ToxicityModel, batches: Batches) -> Batches:
    word_scorer = _make_word_scorer(model.landmarks, model.weights)
    for batch in batches:
        yield _with_values(
            batch, _compute_calibration_features(model, word_scorer, batch["text"])
        )


def _extract_distinct_words(batches: Batches) -> Batches:
    for rows, texts in iter_text_chunks(batches):
        sentences = Sentences.of(texts)
        encoded = sentences.words.dictionary_encode()
        pairs = np.sort(
            segment_ids(sentences.word_bounds[sentences.bounds]) << 32
            | encoded.indices.to_numpy()
        )
        pairs = pairs[run_bounds(pairs)[:-1]]
        words = encoded.dictionary.take(pairs & 0xFFFFFFFF).view(pa.string())
        yield rows.select(["doc_id", "toxic"]).take(pairs >> 32).append_column(
            "word", words
        )


def _score_hard_negatives(cues: list[str], batches: Batches) -> Batches:
    kernel = Landmarks(cues)
    for batch in batches:
        similarity = kernel.kernel(_to_string_list(batch["word"])).max(axis=1)
        yield pa.record_batch(
            {
                "word": batch["word"],
                "merit": similarity * np.sqrt(batch["n"].to_numpy()),
            }
        )


def _select_candidate_sentences(
    kernel: Landmarks, cues: dict[str, float], batches: Batches
) -> Batches:
    """Yield kernel rows for the sentences in each document most similar to the cues, highest score first."""
    cue_scorer = _make_word_scorer(list(cues), list(cues.values()))
    for rows, texts in iter_text_chunks(batches):
        sentences = Sentences.of(texts)
        order, text_ids, ranks = _rank_sentences(
            sentences, sentences.sums(cue_scorer(sentences.words).to_numpy())
        )
        selected = order[ranks < _CANDIDATES_PER_DOCUMENT]
        lengths = np.diff(sentences.word_bounds)[selected]
        encoded = sentences.words.take(
            ranges(sentences.word_bounds[selected], lengths)
        ).dictionary_encode()
        word_kernels = kernel.kernel(_to_string_list(encoded.dictionary))
        word_ids = encoded.indices.to_numpy()
        sums = np.zeros((len(selected), len(kernel.words)))
        starts = lengths_to_bounds(lengths)[:-1]
        for offset in range(lengths.max(initial=0)):
            sums[lengths > offset] += word_kernels[
                word_ids[starts[lengths > offset] + offset]
            ]
        yield _with_values(
            rows.select(["doc_id", "toxic"]).take(
                text_ids[ranks < _CANDIDATES_PER_DOCUMENT]
            ),
            sums,
        )


def _with_values(rows: pa.RecordBatch, matrix: np.ndarray) -> pa.RecordBatch:
    values = list_array(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.astype(np.float32).ravel()
    )
    return rows.select(["doc_id", "toxic"]).append_column("values", values)


def _to_string_list(words: pa.Array) -> list[str]:
    return words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
