"""Exact document deduplication using composable polynomial fingerprints, verified by byte comparison.

The fingerprint of bytes b[0], b[1], ... is the sum of b[i] * base ** i modulo a prime, computed for two primes.
For a concatenation, fingerprint(x + y) = fingerprint(x) + fingerprint(y) * base ** len(x). This lets separate
tasks hash the chunks of a large document and Spark sum the results in any order.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.corpus import (
    Batches,
    prepare_corpus_texts,
    materialize,
    iter_text_chunks,
    split_texts,
    exclude_documents,
)
from touchledger.operators.joins import bloom_semi_join, skew_join

CHUNK_BYTES = 1 << 16
# (base, prime) pairs. Primes are below 2 ** 31 so the product of two residues fits in a 64-bit integer.
POLYNOMIALS = ((1_000_000_007, 2_147_483_647), (998_244_353, 2_147_483_629))


def compute_fingerprints(
    texts_df: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Compute a `fingerprint` (length and residues) per `prepare_corpus_texts` row, independent of `chunk_bytes`."""
    if not 0 < chunk_bytes <= 1 << 24:
        raise ValueError("a chunk has between 1 and 2 ** 24 bytes")
    is_large = F.length("text") > chunk_bytes
    large_doc_chunks_df = split_texts(
        texts_df.filter(is_large), chunk_bytes
    ).repartition("doc_id", "offset")
    chunks_df = split_texts(texts_df.filter(~is_large), chunk_bytes).union(
        large_doc_chunks_df
    )
    schema = "doc_id long, n_bytes long, " + ", ".join(
        f"term_{index} long" for index in range(len(polynomials))
    )
    residues = (
        (F.sum(f"term_{index}") % prime).cast("int").alias(f"residue_{index}")
        for index, (_, prime) in enumerate(polynomials)
    )
    terms_df = chunks_df.mapInArrow(
        partial(_compute_shifted_hashes, chunk_bytes, tuple(polynomials)), schema
    )
    return terms_df.groupBy("doc_id").agg(
        F.struct(F.sum("n_bytes").alias("n_bytes"), *residues).alias("fingerprint")
    )


def group_exact_duplicates(
    documents_df: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return each document's `doc_id`, `keep_id` (the largest ID with identical text) and `group_size`.

    A document joins its fingerprint's group only if all its chunks match those of the canonical document
    (`keep_id`). Mismatched documents are regrouped, so a hash collision never merges different texts.

    The corpus rules apply (see `llm.corpus`): null and empty texts form one group, rows with the same ID are one
    document, null IDs and extra columns are ignored, and empty input produces empty output. Texts are compared
    in full regardless of length.
    """
    texts_df = prepare_corpus_texts(documents_df)
    unresolved_df = materialize(
        compute_fingerprints(texts_df, chunk_bytes, polynomials)
    )
    resolved_dfs = []
    while not resolved_dfs or not unresolved_df.isEmpty():
        canonical_ids_df = unresolved_df.groupBy("fingerprint").agg(
            F.max("doc_id").alias("keep_id")
        )
        candidates_df = materialize(
            skew_join(unresolved_df, canonical_ids_df, "fingerprint")
        )
        unresolved_df = materialize(
            _find_hash_collisions(
                candidates_df.filter("doc_id != keep_id"), texts_df, chunk_bytes
            )
        )
        resolved_dfs.append(
            candidates_df.join(unresolved_df, "doc_id", "left_anti").select(
                "doc_id", "keep_id"
            )
        )
    members_df = reduce(DataFrame.union, resolved_dfs)
    group_sizes_df = members_df.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    return skew_join(members_df, group_sizes_df, "keep_id").select(
        "doc_id", "keep_id", "group_size"
    )


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest ID. Rows with a null ID are kept."""
    return exclude_documents(
        documents_df, group_exact_duplicates(documents_df).filter("doc_id != keep_id")
    )


def _find_hash_collisions(
    candidates_df: DataFrame, texts_df: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return candidates that differ from their canonical document. Joined rows hold two chunks, not full texts."""

    def get_chunks(ids_df: DataFrame) -> DataFrame:
        return split_texts(bloom_semi_join(texts_df, ids_df, "doc_id"), chunk_bytes)

    candidate_chunks_df = skew_join(get_chunks(candidates_df), candidates_df, "doc_id")
    canonical_chunks_df = get_chunks(
        candidates_df.select(F.col("keep_id").alias("doc_id"))
    ).toDF("keep_id", "offset", "original")
    chunk_pairs_df = skew_join(
        candidate_chunks_df, canonical_chunks_df, ["keep_id", "offset"]
    )
    return (
        chunk_pairs_df.filter("text != original")
        .select("doc_id", "fingerprint")
        .distinct()
    )


def _compute_shifted_hashes(
    chunk_bytes: int, polynomials: Sequence[tuple[int, int]], batches: Batches
) -> Batches:
    """Compute each chunk's fingerprint, multiplied by base ** offset to account for its position in the document."""
    powers = [_modular_powers(base, prime, chunk_bytes) for base, prime in polynomials]
    for batch, chunks in iter_text_chunks(batches):
        columns = {"doc_id": batch["doc_id"], "n_bytes": np.diff(chunks.bounds)}
        chunk_spans = list(
            zip(batch["offset"].to_pylist(), pairwise(chunks.bounds.tolist()))
        )
        for index, (base, prime) in enumerate(polynomials):
            columns[f"term_{index}"] = [
                int(chunks.data[start:end] @ powers[index][: end - start])
                * pow(base, offset, prime)
                % prime
                for offset, (start, end) in chunk_spans
            ]
        yield pa.record_batch(columns)


def _modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, dtype=np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers
