"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchledger.llm.arrays import lengths_to_bounds, ranges
from touchledger.llm.corpus import (
    Batches,
    prepare_corpus_texts,
    materialize,
    iter_text_chunks,
    exclude_documents,
)
from touchledger.llm.dedup.hamming_trie import find_hamming_edges
from touchledger.operators.components import connected_components
from touchledger.operators.joins import skew_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


def simhash_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute each document's 64-bit `fingerprint`: a bit is set if over half of its XXH64 shingle hashes set it.

    Words are split on ASCII whitespace, and A to Z are lowercased. Every occurrence of a shingle is counted. A
    text with fewer than `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return prepare_corpus_texts(documents).mapInArrow(
        partial(_compute_fingerprints, shingle_words), "doc_id long, fingerprint long"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates and return each document's `doc_id`, `fingerprint` and `component_id`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and each connected
    component is labelled with its smallest document id. Fingerprints are deduplicated before the join.

    The corpus rules apply (see `llm.corpus`): null, empty and blank texts share fingerprint 0, duplicate rows
    count as one document, rows without an id and extra columns are ignored, and empty input gives empty output.
    Texts are hashed in full regardless of length.
    """
    fingerprints = materialize(simhash_fingerprints(documents, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        find_hamming_edges(nodes, max_distance, spanning=True)
    )
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("id")
    )
    labelled = skew_join(fingerprints, labels, "fingerprint")
    return labelled.select("doc_id", "fingerprint", F.col("id").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per component, the one with the smallest id. Rows without an id are also kept."""
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    return exclude_documents(documents, groups.filter("doc_id != component_id"))


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for rows, texts in iter_text_chunks(batches):
        words = texts.ascii_lower().words()
        starts, ends, bounds = words.shingles(shingle_words)
        hashes = np.fromiter(
            map(xxh64_intdigest, words.joined(starts, ends), repeat(SEED)),
            "<u8",
            len(starts),
        )
        majority_bits = 2 * _count_set_bits(hashes, bounds) > np.diff(bounds)[:, None]
        fingerprints = np.packbits(majority_bits, bitorder="little").view("<i8")
        yield pa.record_batch({"doc_id": rows["doc_id"], "fingerprint": fingerprints})


def _count_set_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count how often each bit is set in each text's hashes.

    Eight bit positions are counted at once in one-byte counters, using chunks of at most 255 hashes to avoid overflow.
    """
    chunk_counts = (np.diff(bounds) + 254) // 255
    starts = np.repeat(bounds[:-1], chunk_counts) + 255 * ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    totals = np.zeros((len(starts) + 1, 64), dtype=np.int64)
    for bit in range(8):
        counts = np.add.reduceat(hashes >> bit & _BYTE_LSB_MASK, starts)
        totals[1:, bit::8] = counts.view(np.uint8).reshape(-1, 8)
    return np.diff(totals.cumsum(axis=0)[lengths_to_bounds(chunk_counts)], axis=0)
