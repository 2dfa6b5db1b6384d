"""Detect and remove benchmark contamination in a training corpus.

Texts are tokenized into words: sequences of digits, letters and non-ASCII characters, with A to Z lowercased.
Each n-gram of `window_words` words in a benchmark item is a *window*; a shorter item forms a single window.

Window hashes are broadcast as a bounded-size membership filter, and every corpus n-gram is probed map-side.
Only the few candidates that pass are shuffled and verified against the windows' words. The result is therefore
exact for a benchmark of any size; a larger one only lets more candidates through the filter.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import Texts, Words, hash_ngrams, segment_ids
from touchledger.llm.corpus import (
    Batches,
    prepare_corpus_texts,
    only,
    materialize,
    iter_text_chunks,
    to_utf8,
    exclude_documents,
)
from touchledger.llm.hash_sets import HashSet
from touchledger.llm.spans import (
    total_span_length,
    remove_spans,
    merge_spans,
    coalesce_spans,
)
from touchledger.operators.joins import semi_join, skew_join

WINDOW_WORDS = 10

_WORD_BYTE_MASK = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_SCAN_SCHEMA = (
    "doc_id long, n_words long, first long, start long, end long, words binary"
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find n-gram overlap between `documents` and a `benchmark` with `item_id` and `text` columns.

    Returns one row per document with `doc_id`, `n_words`, `n_hit` (the number of words covered by a matching
    window), the matched `item_ids` in ascending order, and the byte `spans` of the matches.

    The corpus rules apply (see `llm.corpus`): null or empty texts have no words, duplicate rows count as one
    document, rows without an id and extra columns are ignored, and empty input gives empty output. Texts are
    searched in full regardless of length. Items without words match nothing, duplicate items count once, items
    without an id count towards `n_hit` but are omitted from `item_ids`, and an empty benchmark gives no matches.
    """
    items = only(benchmark, "item_id", "text").select(
        "item_id", to_utf8("text").alias("text")
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, length long, hash long, words binary"
    windows = materialize(
        items.mapInArrow(partial(_generate_benchmark_windows, window_words), schema)
    )
    lengths = sorted(
        row.length for row in windows.select("length").distinct().collect()
    )

    scanned = materialize(
        prepare_corpus_texts(documents).mapInArrow(
            partial(_scan_for_candidates, HashSet.of(windows), lengths), _SCAN_SCHEMA
        )
    )
    matches = materialize(
        semi_join(scanned.filter("words is not null"), windows, "words")
    )
    word_spans = matches.select(
        "doc_id",
        F.col("first").alias("start"),
        (F.col("first") + F.col("n_words")).alias("end"),
    )
    matched_items = skew_join(
        matches.select("doc_id", "words").distinct(),
        windows.select("words", "item_id").distinct(),
        "words",
    )
    item_ids = matched_items.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return (
        scanned.filter("words is null")
        .select("doc_id", "n_words")
        .join(merge_spans(word_spans).toDF("doc_id", "word_spans"), "doc_id", "left")
        .join(merge_spans(matches), "doc_id", "left")
        .join(item_ids, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            total_span_length("word_spans").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast(f"array<{id_type}>")).alias(
                "item_ids"
            ),
            coalesce_spans("spans").alias("spans"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Keep one full row per document that matches no benchmark window. Rows without an id are also kept."""
    return exclude_documents(
        documents,
        find_contamination(documents, benchmark, window_words).filter("n_hit > 0"),
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each document's `doc_id`, its `text` with benchmark matches removed, and the removed byte `spans`."""
    spans = (
        find_contamination(documents, benchmark, window_words)
        .filter("n_hit > 0")
        .select("doc_id", "spans")
    )
    cleaned = remove_spans(prepare_corpus_texts(documents), spans)
    return cleaned.select("doc_id", F.col("kept").cast("string").alias("text"), "spans")


def _split_words(texts: Texts) -> Words:
    return texts.ascii_lower().words(_WORD_BYTE_MASK)


def _generate_benchmark_windows(window_words: int, batches: Batches) -> Batches:
    for rows, texts in iter_text_chunks(batches):
        words = _split_words(texts)
        starts, ends, bounds = words.shingles(window_words)
        lengths = ends - starts
        word_hashes = words.hashes()
        hashes = np.empty(len(starts), dtype=np.uint64)
        for length in np.unique(lengths).tolist():
            hashes[lengths == length] = hash_ngrams(word_hashes, length)[
                starts[lengths == length]
            ]
        ngrams = pa.array(words.joined(starts, ends), pa.binary())
        columns = [
            rows["item_id"].take(segment_ids(bounds)),
            lengths,
            hashes.view(np.int64),
            ngrams,
        ]
        yield pa.record_batch(columns, ["item_id", "length", "hash", "words"])


def _scan_for_candidates(
    windows: HashSet, lengths: list[int], batches: Batches
) -> Batches:
    """Yield one row per n-gram that may match a window, plus one word-count row per document with null `words`."""
    column_names = [column.split()[0] for column in _SCAN_SCHEMA.split(", ")]
    for rows, texts in iter_text_chunks(batches):
        words = _split_words(texts)
        word_hashes = words.hashes()
        null_columns = [
            pa.nulls(len(rows), dtype) for dtype in (*[pa.int64()] * 3, pa.binary())
        ]
        yield pa.record_batch(
            [rows["doc_id"], np.diff(words.bounds), *null_columns], column_names
        )
        for length in lengths:
            starts = np.flatnonzero(windows.may_hold(hash_ngrams(word_hashes, length)))
            doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            in_bounds = starts + length <= words.bounds[doc_indices + 1]
            starts = starts[in_bounds]
            doc_indices = doc_indices[in_bounds]
            if len(starts):
                byte_starts = words.starts[starts]
                byte_ends = words.ends[starts + length - 1]
                offsets = [
                    starts - words.bounds[doc_indices],
                    byte_starts - texts.bounds[doc_indices],
                    byte_ends - texts.bounds[doc_indices],
                ]
                ngrams = pa.array(words.joined(starts, starts + length), pa.binary())
                yield pa.record_batch(
                    [
                        rows["doc_id"].take(doc_indices),
                        np.full(len(doc_indices), length),
                        *offsets,
                        ngrams,
                    ],
                    column_names,
                )
