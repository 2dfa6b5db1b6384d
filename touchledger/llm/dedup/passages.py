"""Detect passages that are near-duplicates of a passage in an earlier document, using compact windows.

1. Compute each document's compact windows from its word shingles, once per hash function.
2. Group windows by min-hash and link each to its most likely sources: the first window in the group, the first
   with the same left or right context, and the first that contains any one of its passages.
3. Interval-join the links between each pair of documents. Where links from enough hash functions overlap
   in both documents, merge them into a candidate pair of passages.
4. Verify candidates against their text by computing the Jaccard similarity of their shingles.
5. If a window still has words outside all verified passages, compare its context with each earlier member of
   its group until all words are covered or the group is exhausted. This prevents any number of earlier
   documents that only share some of its lines from masking the true source.

Every reported pair is verified, and an exact duplicate of a passage in an earlier document is always a candidate.
As with any min-hash search, edited passages may be missed: with the defaults, two passages of minimum length and
similarity share enough min-hashes 97% of the time. Recall is higher for longer or more similar passages.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchledger.llm.arrays import (
    CHUNK_BYTES,
    Texts,
    Words,
    lengths_to_bounds,
    hash_ngrams,
    mix64,
    segment_ids,
    ranges,
    run_bounds,
    chunk_slices,
)
from touchledger.llm.corpus import (
    Batches,
    prepare_corpus_texts,
    materialize,
    iter_text_chunks,
    iter_complete_groups,
)
from touchledger.llm.dedup.compact_windows import compact_windows
from touchledger.llm.dedup.shared_runs import ABSENT, SharedRuns
from touchledger.llm.hash_sets import find_duplicate_hashes
from touchledger.llm.spans import SPANS_TYPE, remove_spans, merge_spans, coalesce_spans
from touchledger.operators.components import find_local_components
from touchledger.operators.joins import bloom_semi_join, skew_join

# A window represents the minimum-length passages that start at word offsets `first` to `first + more`.
# `surroundings` packs a 16-bit hash of each side of its min-hash shingle. The first `early` passages cover the left
# side and the rest cover the right. For the first hash function, `trace` holds a four-byte hash of each passage,
# and `tied` is set if any of them contains the min-hash shingle twice. The passages span bytes `start` to `end`.
# `context` hashes the text within `reach` of the min-hash shingle, which extends that span by `before` and `after` bytes.
_WINDOW_SCHEMA = (
    "min_hash long, doc_id long, first int, more short, early short, surroundings int, trace binary, tied boolean, "
    "start int, end int, before int, after int, context long"
)
_EXTENT_COLUMNS = ("start", "end", "before", "after")
_CONTEXT_SCHEMA = f"min_hash long, size long, start int, end int, before int, after int, spans {SPANS_TYPE}, doc_id long, text binary"
_LEFT, _RIGHT = ~0xFFFF, 0xFFFF
_LINK_SCHEMA = "doc_id long, first int, more short, source_id long, source_first int, source_more short"
_CANDIDATE_SCHEMA = (
    "doc_id long, first int, end int, source_id long, source_first int, source_end int"
)
_PAIR_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (
            "doc_id",
            "start",
            "end",
            "source_id",
            "source_start",
            "source_end",
            "n_words",
        )
    ]
    + [("similarity", pa.float64())]
)
# A pair, plus the start of the source window and the byte offsets of the previously unresolved `shingles` it covers.
_MATCH_SCHEMA = pa.schema(
    [*_PAIR_SCHEMA, ("source_window", pa.int64()), ("shingles", pa.list_(pa.int64()))]
)
_MAX_HASHES = 64
# Sentinel `function` value for links between identical passages, which match under every hash function.
_ALL_HASH_FUNCTIONS = -1
# Approximate limit on the windows of one group that a task compares. Larger groups are split across tasks.
GROUP_WINDOWS = 1 << 14
_WINDOWS_AT_ONCE, _PAIRS_AT_ONCE = 1 << 8, 1 << 13
# With at most this many earlier windows, a brute-force comparison is faster than pruning candidates.
_FEW_CANDIDATES_THRESHOLD = 64


@dataclass(frozen=True)
class SimilarityOptions:
    """Passages of at least `min_words` match if their shingle sets meet the Jaccard `similarity` threshold.

    Passages are always compared if they share at least `min_shared` of `hashes` min-hashes. Text is tokenized on
    ASCII whitespace, and only A to Z are lowercased.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    min_shared: int = 2

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words < 1 << 15:
            raise ValueError("1 <= shingle_words <= min_words < 32768 must hold")
        if not 1 <= self.min_shared <= self.hashes <= _MAX_HASHES:
            raise ValueError(f"1 <= min_shared <= hashes <= {_MAX_HASHES} must hold")

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def reach(self) -> int:
        """Context radius in shingles, large enough to span an edit between two runs below the minimum length."""
        return 2 * self.min_shingles


def find_similar_passages(
    documents: DataFrame, likeness: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return near-duplicate passages, each paired with its source in a document with a smaller id.

    The columns are `doc_id`, the byte offsets `start` and `end`, `source_id`, `source_start`, `source_end`, the
    passage's `n_words` and the exact `similarity`. A passage shared by many documents is paired with its first
    occurrence rather than with every copy. Edge cases are handled as in `remove_similar_passages`.
    """
    return _find_similar_pairs(prepare_corpus_texts(documents), likeness)


def remove_similar_passages(
    documents: DataFrame, likeness: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Remove all passages reported by `find_similar_passages`, keeping only their first occurrences.

    Returns one row per document with `doc_id`, `n_bytes`, the removed byte `spans`, the `source_ids` in ascending
    order, and the remaining `text`. Duplicates within a single document are kept.

    The standard corpus rules apply (see `llm.corpus`): nothing is removed from null, empty or short texts, duplicate
    rows count as a single document, rows without an id and extra columns are ignored, and empty input gives empty
    output. Texts are searched in full regardless of length.
    """
    texts = prepare_corpus_texts(documents)
    pairs = materialize(_find_similar_pairs(texts, likeness))
    sources = pairs.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("source_id")).alias("source_ids")
    )
    return remove_spans(texts, merge_spans(pairs).join(sources, "doc_id")).select(
        "doc_id",
        "n_bytes",
        "spans",
        F.coalesce("source_ids", F.array().cast("array<long>")).alias("source_ids"),
        F.col("kept").cast("string").alias("text"),
    )


def _find_similar_pairs(texts: DataFrame, likeness: SimilarityOptions) -> DataFrame:
    """Return verified pairs. Most min-hashes are unique, so they are filtered out before the wider aggregations."""
    windows = texts.mapInArrow(partial(_generate_windows, likeness), _WINDOW_SCHEMA)
    duplicate_hashes = materialize(
        find_duplicate_hashes(texts, partial(_iter_min_hashes, likeness)).toDF(
            "min_hash"
        )
    )
    shared_windows = materialize(
        skew_join(
            bloom_semi_join(windows, duplicate_hashes, "min_hash"),
            duplicate_hashes,
            "min_hash",
            "left_semi",
        )
    )
    linked_pairs = materialize(
        _verify_linked_pairs(
            texts,
            _build_candidate_links(shared_windows.drop(*_EXTENT_COLUMNS, "context")),
            likeness,
        )
    )
    return linked_pairs.unionByName(
        _find_remaining_pairs(
            texts, _find_unresolved_groups(shared_windows, linked_pairs), likeness
        )
    )


def _verify_linked_pairs(
    texts: DataFrame, links: DataFrame, likeness: SimilarityOptions
) -> DataFrame:
    sorted_links = (
        links.repartition("doc_id")
        .distinct()
        .sortWithinPartitions("doc_id", "source_id", "first")
    )
    candidates = materialize(
        sorted_links.mapInArrow(
            partial(_merge_linked_intervals, likeness), _CANDIDATE_SCHEMA
        )
    )

    target_keys = ["doc_id", "first", "end"]
    source_keys = ["source_id", "source_first", "source_end"]
    excerpts = materialize(
        _get_excerpts(
            texts,
            candidates.select(*target_keys).union(candidates.select(*source_keys)),
        )
    )
    with_source = skew_join(
        candidates,
        excerpts.toDF(*source_keys, "source_offset", "source_text"),
        source_keys,
    )
    return skew_join(with_source, excerpts, target_keys).mapInArrow(
        partial(_verify_candidates, likeness), from_arrow_schema(_PAIR_SCHEMA)
    )


def _find_unresolved_groups(windows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the min-hash groups, with their `size`, where a window not covered by `pairs` may have unchecked sources.

    Each window is annotated with the `spans` of the pairs that overlap it. Covered windows only serve as sources, so
    they are deduplicated by context. Groups of two windows are already linked. Most groups are resolved, and an
    aggregation over narrow rows filters them out before any contexts are compared.
    """
    start = F.col("start")
    end = F.col("end")
    spans = materialize(merge_spans(pairs))
    overlapping_spans = F.filter(
        coalesce_spans("spans"), lambda span: (span.start < end) & (start < span.end)
    )
    is_unresolved = ~F.exists(
        coalesce_spans("spans"), lambda span: (span.start <= start) & (end <= span.end)
    )
    last_unresolved_id = F.max(F.when(F.col("open"), F.col("doc_id"))).alias(
        "last_open"
    )

    def with_spans(df: DataFrame) -> DataFrame:
        return skew_join(df, spans, "doc_id", "left").withColumns(
            {"spans": overlapping_spans, "open": is_unresolved}
        )

    def summarize_unresolved(df: DataFrame) -> DataFrame:
        groups = df.groupBy("min_hash").agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("first_id"),
            last_unresolved_id,
        )
        return groups.where("size > 2 and first_id < last_open")

    annotated = with_spans(
        bloom_semi_join(
            windows, materialize(summarize_unresolved(with_spans(windows))), "min_hash"
        )
    )
    columns = ["doc_id", *_EXTENT_COLUMNS, "spans", "open"]
    first_per_context = annotated.groupBy("min_hash", "context").agg(
        F.min(F.struct(*columns)).alias("window")
    )
    members = annotated.where("open").select("min_hash", *columns)
    members = materialize(
        members.union(
            first_per_context.select("min_hash", "window.*").where("not open")
        )
    )
    members = skew_join(members, summarize_unresolved(members), "min_hash")
    return materialize(
        members.where("doc_id <= last_open").drop("first_id", "last_open", "open")
    )


def _find_remaining_pairs(
    texts: DataFrame, members: DataFrame, likeness: SimilarityOptions
) -> DataFrame:
    """Pair each unresolved shingle from `_find_unresolved_groups` with its earliest source in a similar passage.

    Large groups are hash-partitioned into blocks, and each pair of blocks is compared in a separate `cell`.
    """
    window = F.struct("min_hash", "size", *_EXTENT_COLUMNS, "spans")
    by_document = members.groupBy("doc_id").agg(F.collect_list(window).alias("windows"))
    texts_with_windows = materialize(
        bloom_semi_join(texts, members, "doc_id").join(by_document, "doc_id")
    )
    contexts = texts_with_windows.mapInArrow(_extract_contexts, _CONTEXT_SCHEMA)

    n_blocks = F.when(
        F.col("size") > GROUP_WINDOWS, F.ceil(2 * F.col("size") / GROUP_WINDOWS)
    ).otherwise(1)
    block = F.pmod(F.xxhash64("doc_id", "start"), n_blocks)
    other_block = F.col("other")
    replicated = contexts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    cell = F.xxhash64(
        "min_hash", F.least(block, other_block), F.greatest(block, other_block)
    ).alias("cell")
    cells = replicated.where((other_block != block) | (n_blocks == 1)).select(
        cell, "doc_id", *_EXTENT_COLUMNS, "spans", "text"
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "cell", "doc_id", "start"
    )
    matches = sorted_cells.mapInArrow(
        partial(_search_cells, likeness), from_arrow_schema(_MATCH_SCHEMA)
    )

    earliest_match = F.min(
        F.struct(
            "source_id", "source_window", F.struct(*_PAIR_SCHEMA.names).alias("pair")
        )
    ).alias("first")
    by_shingle = matches.withColumn("shingle", F.explode("shingles")).groupBy(
        "doc_id", "shingle"
    )
    return by_shingle.agg(earliest_match).select("first.pair.*").distinct()


def _build_candidate_links(shared_windows: DataFrame) -> DataFrame:
    """Link windows that share a min-hash to their most likely sources."""

    def with_key(df: DataFrame, key: Column, hash_index: Column) -> DataFrame:
        return df.withColumns({"key": key, "function": hash_index.cast("byte")})

    by_hash = with_key(
        shared_windows.drop("trace"),
        F.col("min_hash"),
        F.pmod("min_hash", F.lit(_MAX_HASHES)),
    )
    by_trace = with_key(
        shared_windows.where("trace is not null"),
        F.xxhash64("min_hash", "trace"),
        F.lit(_ALL_HASH_FUNCTIONS),
    )
    has_earlier_source = F.col("source.doc_id") < F.col("doc_id")
    is_exact = F.col("function") == _ALL_HASH_FUNCTIONS
    coarse_links = _with_first_of_group(
        by_hash.unionByName(by_trace, allowMissingColumns=True)
    )
    coarse_links = materialize(
        coarse_links.where(has_earlier_source | is_exact).withColumn(
            "trace", F.when(~has_earlier_source, F.col("trace"))
        )
    )

    def side_hash(side: int, column: str = "surroundings") -> Column:
        return F.col(column).bitwiseAND(side)

    mismatched_side_keys = (
        F.when(
            side_hash(side) != side_hash(side, "source.surroundings"), _side_key(side)
        )
        for side in (_LEFT, _RIGHT)
    )
    by_side = (
        coarse_links.where(~is_exact)
        .withColumn("key", F.explode(F.array(*mismatched_side_keys)))
        .where("key is not null")
    )

    first_occurrences = coarse_links.where(is_exact & ~has_earlier_source)
    sides = materialize(_find_shared_sides(first_occurrences))
    is_hot_key = F.col("count") > GROUP_WINDOWS
    sorted_sides = (
        sides.where(~is_hot_key)
        .repartition("key")
        .sortWithinPartitions("key", "doc_id", "first")
    )
    exact_links = sorted_sides.mapInArrow(
        _link_identical_passages, _LINK_SCHEMA
    ).withColumn("function", F.lit(_ALL_HASH_FUNCTIONS))
    # With a min-hash tie, copies of a passage may be centered on different shingles, so side hashes are unreliable.
    tied = first_occurrences.where("tied").withColumn("key", F.col("min_hash"))
    fallback = sides.where(is_hot_key).unionByName(tied, allowMissingColumns=True)
    fallback = fallback.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("trace"), F.lit(4)))
    )
    by_passage = with_key(
        fallback,
        F.xxhash64("key", F.substring("trace", F.col("at"), 4)),
        F.lit(_ALL_HASH_FUNCTIONS),
    )

    columns = ["key", "doc_id", "first", "more", "surroundings", "function"]
    fine_links = _with_first_of_group(
        by_side.select(*columns).union(by_passage.select(*columns)), min_size=2
    )
    source_exprs = [
        "source.doc_id as source_id",
        "source.first as source_first",
        "source.more as source_more",
    ]
    links = (
        coarse_links.select(*fine_links.columns)
        .union(fine_links)
        .where(has_earlier_source)
    )
    return links.selectExpr(
        "doc_id", "first", "more", "function", *source_exprs
    ).unionByName(exact_links)


def _side_key(side: int) -> Column:
    return F.xxhash64("min_hash", F.lit(side), F.col("surroundings").bitwiseAND(side))


def _find_shared_sides(windows: DataFrame) -> DataFrame:
    """Return sides shared by multiple windows, with their `key`, window `count` and the covering passages' `trace`.

    Unless there is a min-hash tie, two windows can only share a passage if they share the side that it covers.
    """
    split_offset = 4 * F.col("early")
    traces = {
        _LEFT: F.substring("trace", 1, split_offset),
        _RIGHT: F.substr("trace", split_offset + 1),
    }
    side_structs = F.array(
        *(
            F.struct(_side_key(side).alias("key"), trace.alias("trace"))
            for side, trace in traces.items()
        )
    )
    sides = windows.select(
        "doc_id", "first", "more", "surroundings", F.inline(side_structs)
    ).where(F.length("trace") > 0)
    return skew_join(sides, sides.groupBy("key").count().where("count > 1"), "key")


def _link_identical_passages(batches: Batches) -> Batches:
    """Link each sorted `_find_shared_sides` row to the first occurrence of each of its passages in its group."""
    for sides in iter_complete_groups(batches, "key"):
        traces = Texts.of(pa.array(sides["trace"], pa.binary()))
        window_ids = segment_ids(traces.bounds // 4)
        passage_keys = segment_ids(run_bounds(sides["key"]))[
            window_ids
        ] << 32 | traces.data.view("<u4")
        _, first_indices, inverse = np.unique(
            passage_keys, return_index=True, return_inverse=True
        )
        pairs = _distinct(window_ids << 32 | window_ids[first_indices][inverse])
        target, source = (
            [sides[name][rows] for name in ("doc_id", "first", "more")]
            for rows in divmod(pairs, 1 << 32)
        )
        names = [column.split()[0] for column in _LINK_SCHEMA.split(", ")]
        yield pa.record_batch([*target, *source], names).filter(source[0] < target[0])


def _with_first_of_group(windows: DataFrame, min_size: int = 1) -> DataFrame:
    """Replace `key` with `source`, the first window with that key, dropping groups smaller than `min_size`."""
    source = F.min(F.struct("doc_id", "first", "more", "surroundings")).alias("source")
    groups = (
        windows.groupBy("key")
        .agg(source, F.count("*").alias("size"))
        .where(F.col("size") >= min_size)
    )
    return skew_join(windows, groups.drop("size"), "key").drop("key")


def _get_excerpts(texts: DataFrame, word_ranges: DataFrame) -> DataFrame:
    """Return the byte `offset` and `text` of each distinct word range (`doc_id`, `first`, `end`)."""
    by_document = (
        word_ranges.distinct()
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "end")).alias("ranges"))
    )
    texts_with_ranges = bloom_semi_join(texts, word_ranges, "doc_id").join(
        by_document, "doc_id"
    )
    return texts_with_ranges.mapInArrow(
        _extract_excerpts, "doc_id long, first int, end int, offset long, text binary"
    )


def _hash_shingles(
    texts: Texts, likeness: SimilarityOptions
) -> tuple[Words, np.ndarray]:
    """Return the words and the hash of the shingle starting at each word."""
    words = texts.ascii_lower().words()
    return words, hash_ngrams(words.hashes(), likeness.shingle_words)


def _iter_window_trees(
    words: Words, shingles: np.ndarray, likeness: SimilarityOptions
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each hash function, yield the shingle hashes, compact windows and min-hashes tagged with its index."""
    text_starts = words.bounds[:-1]
    text_ends = words.bounds[1:] - likeness.shingle_words + 1
    for hash_index in range(likeness.hashes):
        hashes = mix64(shingles + np.uint64(hash_index))
        nodes = compact_windows(hashes, text_starts, text_ends, likeness.min_shingles)
        yield hashes, nodes, (
            hashes[nodes[1]] // _MAX_HASHES * _MAX_HASHES + hash_index
        ).view(np.int64)


def _iter_min_hashes(
    likeness: SimilarityOptions, batches: Batches
) -> Iterator[np.ndarray]:
    for _, texts in iter_text_chunks(batches):
        yield from (
            min_hashes
            for *_, min_hashes in _iter_window_trees(
                *_hash_shingles(texts, likeness), likeness
            )
        )


def _generate_windows(likeness: SimilarityOptions, batches: Batches) -> Batches:
    length = likeness.min_shingles
    for batch, texts in iter_text_chunks(batches):
        words, shingles = _hash_shingles(texts, likeness)
        text_starts = words.bounds[:-1]
        text_ends = words.bounds[1:] - likeness.shingle_words + 1
        prefix_sums = np.append(np.uint64(0), np.cumsum(mix64(~shingles)))
        for hash_index, (hashes, (starts, centers, ends), min_hashes) in enumerate(
            _iter_window_trees(words, shingles, likeness)
        ):
            text_idx = np.searchsorted(words.bounds, centers, side="right") - 1
            first_starts = np.maximum(starts, centers - length + 1)
            n_extra = np.minimum(centers, ends - length) - first_starts
            traces = pa.nulls(len(first_starts), pa.binary())
            tied = np.zeros(len(first_starts), dtype=bool)
            if hash_index == 0:
                passage_starts = ranges(first_starts, n_extra + 1)
                digests = (
                    (prefix_sums[passage_starts + length] - prefix_sums[passage_starts])
                    >> 32
                ).astype("<u4")
                traces = Texts(
                    digests.view(np.uint8), 4 * lengths_to_bounds(n_extra + 1)
                ).to_arrow()
                ranks = (hashes >> 32).astype(np.uint32)
                widths = n_extra + length
                min_positions = np.flatnonzero(
                    ranks[ranges(first_starts, widths)]
                    == np.repeat(ranks[centers], widths)
                )
                tied = (
                    np.diff(np.searchsorted(min_positions, lengths_to_bounds(widths)))
                    > 1
                )
            # From any of its shingles, a passage extends at least half the minimum length in one direction.
            left_hash = (
                prefix_sums[centers]
                - prefix_sums[np.maximum(centers - length // 2, text_starts[text_idx])]
            )
            right_hash = (
                prefix_sums[np.minimum(centers + 1 + length // 2, text_ends[text_idx])]
                - prefix_sums[centers]
            )
            context_start = np.maximum(centers - likeness.reach, text_starts[text_idx])
            context_end = np.minimum(centers + 1 + likeness.reach, text_ends[text_idx])
            start = words.starts[first_starts]
            end = words.ends[first_starts + n_extra + likeness.min_words - 1]
            windows = {
                "min_hash": min_hashes,
                "doc_id": batch["doc_id"].to_numpy()[text_idx],
                "first": (first_starts - text_starts[text_idx]).astype(np.int32),
                "more": n_extra.astype(np.int16),
                "early": np.clip(
                    centers - length // 2 - first_starts + 1, 0, n_extra + 1
                ).astype(np.int16),
                "surroundings": (left_hash >> 48 << 16 | right_hash >> 48)
                .astype(np.uint32)
                .view(np.int32),
                "trace": traces,
                "tied": tied,
                "start": (start - texts.bounds[text_idx]).astype(np.int32),
                "end": (end - texts.bounds[text_idx]).astype(np.int32),
                "before": (start - words.starts[context_start]).astype(np.int32),
                "after": (
                    words.ends[context_end + likeness.shingle_words - 2] - end
                ).astype(np.int32),
                "context": (prefix_sums[context_end] - prefix_sums[context_start]).view(
                    np.int64
                ),
            }
            yield pa.record_batch(windows)


def _merge_linked_intervals(likeness: SimilarityOptions, batches: Batches) -> Batches:
    for links in iter_complete_groups(batches, "doc_id", "source_id"):
        hash_index = links["function"].astype(np.int64)
        hash_bits = np.where(
            hash_index == _ALL_HASH_FUNCTIONS, -1, 1 << hash_index
        ).view(np.uint64)
        matched_bits = hash_bits.copy()
        for left, right in _find_overlapping_links(links, 0):
            matched_bits[left] |= hash_bits[right]
            matched_bits[right] |= hash_bits[left]
        has_min_shared = np.bitwise_count(matched_bits) >= likeness.min_shared

        component_ids = np.arange(len(has_min_shared))
        for edges in _find_overlapping_links(links, likeness.min_words):
            component_ids = find_local_components(
                len(component_ids), component_ids[edges]
            )[component_ids]
        order = np.argsort(component_ids)
        starts = run_bounds(component_ids[order])[:-1]
        columns = {}
        for side in ("", "source_"):
            first = links[f"{side}first"][order]
            n_extra = links[f"{side}more"][order]
            columns[f"{side or 'doc_'}id"] = links[f"{side or 'doc_'}id"][order[starts]]
            columns[f"{side}first"] = np.minimum.reduceat(first, starts)
            columns[f"{side}end"] = (
                np.maximum.reduceat(first + n_extra, starts) + likeness.min_words
            )
        yield pa.record_batch(columns).filter(
            np.logical_or.reduceat(has_min_shared[order], starts)
        )


def _find_overlapping_links(
    links: dict[str, np.ndarray], max_gap: int
) -> Iterator[np.ndarray]:
    """Sweep sorted links and yield index pairs whose intervals are at most `max_gap` apart in both documents."""
    group_bounds = run_bounds(links["doc_id"], links["source_id"])
    group_end = np.repeat(group_bounds[1:], np.diff(group_bounds))
    first = links["first"]
    source_first = links["source_first"]
    padded_end = first + links["more"] + max_gap
    source_padded_end = source_first + links["source_more"] + max_gap
    left, distance = np.arange(len(first)), 1
    while len(left := left[left + distance < group_end[left]]):
        left = left[first[left + distance] <= padded_end[left]]
        right = left + distance
        overlaps_in_source = (source_first[right] <= source_padded_end[left]) & (
            source_first[left] <= source_padded_end[right]
        )
        yield np.stack([left[overlaps_in_source], right[overlaps_in_source]])
        distance += 1


def _extract_excerpts(batches: Batches) -> Batches:
    for batch, texts in iter_text_chunks(batches):
        words, content = texts.words(), texts.data.tobytes()
        text_idx = np.repeat(
            np.arange(len(batch)), batch["ranges"].value_lengths().to_numpy()
        )
        first, end = (field.to_numpy() for field in batch["ranges"].flatten().flatten())
        starts, ends = (
            words.starts[words.bounds[text_idx] + first],
            words.ends[words.bounds[text_idx] + end - 1],
        )
        columns = [
            batch["doc_id"].take(text_idx),
            first,
            end,
            starts - texts.bounds[text_idx],
        ]
        word_ranges = pa.record_batch(columns, ["doc_id", "first", "end", "offset"])
        for chunk in chunk_slices(lengths_to_bounds(ends - starts), CHUNK_BYTES):
            excerpts = [
                content[low:high] for low, high in zip(starts[chunk], ends[chunk])
            ]
            yield word_ranges[chunk].append_column(
                "text", pa.array(excerpts, pa.binary())
            )


def _extract_contexts(batches: Batches) -> Batches:
    for batch, texts in iter_text_chunks(batches):
        content = texts.data.tobytes()
        text_idx = np.repeat(
            np.arange(len(batch)), batch["windows"].value_lengths().to_numpy()
        )
        windows = pa.RecordBatch.from_struct_array(batch["windows"].flatten())
        windows = windows.append_column("doc_id", batch["doc_id"].take(text_idx))
        start, end, before, after = (
            windows[name].to_numpy() for name in _EXTENT_COLUMNS
        )
        starts, ends = (
            texts.bounds[text_idx] + start - before,
            texts.bounds[text_idx] + end + after,
        )
        for chunk in chunk_slices(lengths_to_bounds(ends - starts), CHUNK_BYTES):
            contexts = [
                content[low:high] for low, high in zip(starts[chunk], ends[chunk])
            ]
            yield windows[chunk].append_column("text", pa.array(contexts, pa.binary()))


def _search_cells(likeness: SimilarityOptions, batches: Batches) -> Batches:
    for windows in iter_complete_groups(
        (batch for batch, _ in iter_text_chunks(batches)), "cell"
    ):
        yield pa.RecordBatch.from_pylist(
            list(_CellIndex(windows, likeness).claims()), _MATCH_SCHEMA
        )


class _CellIndex:
    """Inverted index over sorted window contexts, mapping each shingle to earlier documents in the same cell.

    The matrices have one row per window and one column per shingle in its context.
    """

    def __init__(self, windows: dict[str, np.ndarray], likeness: SimilarityOptions):
        self.windows, self.likeness = windows, likeness
        shape = len(windows["cell"]), 2 * likeness.reach + 1
        self.shingles = np.zeros(shape, np.uint64)
        self.sizes = np.zeros(shape[0], np.int64)
        self.starts, self.ends, self.earlier = (
            np.zeros(shape, np.int32) for _ in range(3)
        )
        offsets = windows["start"] - windows["before"]
        overlap = likeness.shingle_words - 1
        bigrams = np.zeros((shape[0], shape[1] + overlap), np.uint16)
        for rows, texts in Texts.of(
            pa.array(windows["text"], pa.large_binary())
        ).chunks():
            words = texts.ascii_lower().words()
            hashes = words.hashes()
            text_starts = words.bounds[:-1]
            shift = (offsets[rows] - texts.bounds[:-1])[:, None]
            self.shingles[rows] = _gather_padded_rows(
                hash_ngrams(hashes, likeness.shingle_words), text_starts, shape[1]
            )
            self.sizes[rows] = np.diff(words.bounds) - overlap
            self.starts[rows] = (
                _gather_padded_rows(words.starts, text_starts, shape[1]) + shift
            )
            self.ends[rows] = (
                _gather_padded_rows(words.ends, text_starts + overlap, shape[1]) + shift
            )
            bigrams[rows] = _gather_padded_rows(
                hash_ngrams(hashes, 2).astype(np.uint16), text_starts, bigrams.shape[1]
            )

        positions = np.flatnonzero(np.arange(shape[1]) < self.sizes[:, None]).astype(
            np.int32
        )
        keys = (self.shingles + windows["cell"].view(np.uint64)[:, None]).ravel()
        positions = positions[_stable_argsort(keys[positions])]
        posting_bounds = run_bounds(keys[positions], positions // shape[1])
        first_positions = positions[posting_bounds[:-1]]
        counts = np.diff(posting_bounds)
        keys = keys[first_positions]
        self.holders = first_positions // shape[1]
        runs = run_bounds(keys), run_bounds(keys, windows["doc_id"][self.holders])
        key_start, doc_start = (
            bounds[:-1].astype(np.int32).repeat(np.diff(posting_bounds[bounds]))
            for bounds in runs
        )
        self.lows = np.full(shape, -1, np.int32)
        self.previous = np.full(shape, -1, np.int32)
        self.lows.ravel()[positions], self.earlier.ravel()[positions] = (
            key_start,
            doc_start - key_start,
        )
        repeat_idx = ranges(posting_bounds[:-1][counts > 1] + 1, counts[counts > 1] - 1)
        self.previous.ravel()[positions[repeat_idx]] = (
            positions[repeat_idx - 1] % shape[1]
        )
        self.single = self.previous < 0
        self.single.ravel()[first_positions[counts > 1]] = False
        self.has_repeats = ~self.single.all(axis=1)

        runs = run_bounds(windows["cell"]), run_bounds(
            windows["cell"], windows["doc_id"]
        )
        self.cell_start, self.document_start = (
            bounds[:-1].repeat(np.diff(bounds)) for bounds in runs
        )
        self._places = np.full(
            len(self.holders) + 1, ABSENT, np.min_scalar_type(-shape[1] - 1)
        )
        self.is_open = self._outside_spans()
        self.fresh = np.zeros(shape, dtype=bool)
        for rows in self._open_windows():
            self.fresh[rows] = _is_unique_in_row(bigrams[rows])[:, : shape[1]]
            self.is_open[rows] &= self._may_be_alike(rows, self.earlier[rows] > 0)

    def claims(self) -> Iterator[dict]:
        """Yield matches by comparing each window with earlier ones, in order, while it has unresolved shingles."""
        for rows in self._open_windows():
            pending = {row: self._partners(row) for row in rows.tolist()}
            while pending := {
                row: candidates
                for row, candidates in pending.items()
                if len(candidates) and self.is_open[row].any()
            }:
                step = _PAIRS_AT_ONCE // len(pending)
                yield from self._compare(
                    {row: candidates[:step] for row, candidates in pending.items()}
                )
                pending = {
                    row: candidates[step:] for row, candidates in pending.items()
                }

    def _outside_spans(self) -> np.ndarray:
        """Return a mask of each window's shingles that occur in an earlier document and are not covered by `spans`."""
        start = self.windows["start"][:, None]
        end = self.windows["end"][:, None]
        is_unresolved = (self.starts >= start) & (self.ends <= end) & (self.earlier > 0)
        spans = [
            (row, span["start"], span["end"])
            for row, row_spans in enumerate(self.windows["spans"])
            for span in row_spans
        ]
        rows, start, end = np.array(spans, np.int32).reshape(-1, 3).T
        covered = (self.starts[rows] >= start[:, None]) & (
            self.ends[rows] <= end[:, None]
        )
        span_idx, positions = np.nonzero(is_unresolved[rows] & covered)
        is_unresolved[rows[span_idx], positions] = False
        return is_unresolved

    def _open_windows(self) -> Iterator[np.ndarray]:
        rows = np.flatnonzero(self.is_open.any(axis=1))
        return (
            rows[start : start + _WINDOWS_AT_ONCE]
            for start in range(0, len(rows), _WINDOWS_AT_ONCE)
        )

    def _compare(self, candidates_by_row: dict[int, np.ndarray]) -> Iterator[dict]:
        """Find similar ranges in a vectorized pass. Pairs with conflicting runs or repeats are searched individually."""
        target_rows = np.array(list(candidates_by_row))
        target_idx = segment_ids(
            lengths_to_bounds(
                [len(row_candidates) for row_candidates in candidates_by_row.values()]
            )
        )
        rows = target_rows[target_idx]
        candidates = np.concatenate(list(candidates_by_row.values()))
        positions = np.concatenate(
            [
                self._places_in(row, row_candidates)
                for row, row_candidates in candidates_by_row.items()
            ]
        )
        runs = SharedRuns.of(positions)
        use_fast_path = ~(self.has_repeats[rows] | self.has_repeats[candidates])
        use_fast_path[runs.tangled_pairs()] = False

        unresolved_cumsum = lengths_to_bounds(self.is_open[target_rows].ravel())
        run_starts = (target_idx * positions.shape[1])[runs.pair] + runs.own
        run_mask = (
            unresolved_cumsum[run_starts + runs.size] > unresolved_cumsum[run_starts]
        ) & use_fast_path[runs.pair]
        similar_ranges = runs.alike_stretches(
            run_mask, self.likeness.min_shingles, self.likeness.similarity
        )
        fallback_pairs = np.flatnonzero(~use_fast_path)
        full_searches = (
            (pair, None)
            for pair in fallback_pairs[
                self._may_close(rows[fallback_pairs], positions[fallback_pairs])
            ].tolist()
        )
        eligible_cache = {}
        for pair, target_slice in sorted(
            [*similar_ranges, *full_searches], key=itemgetter(0)
        ):
            row, candidate = rows[pair], candidates[pair]
            if not self.is_open[row, target_slice or slice(None)].any():
                continue
            target, source = (
                self.shingles[side, : self.sizes[side]] for side in (row, candidate)
            )
            is_shared = self._places_in(candidate, row) != ABSENT
            is_resolvable = self.is_open[row] & is_shared
            if target_slice is None:
                if (cache_key := (row, is_shared.tobytes())) not in eligible_cache:
                    eligible_cache[cache_key] = _filter_shared_shingles(
                        is_shared, self.previous[row], self.likeness
                    )
                if (eligible_cache[cache_key] & is_resolvable).any():
                    yield from self._close(
                        row,
                        candidate,
                        is_resolvable,
                        _find_similar_ranges(target, source, self.likeness),
                    )
            elif is_resolvable[target_slice].any() and (
                match := _Comparison(target, source, self.likeness).source_range(
                    target_slice
                )
            ):
                yield from self._close(
                    row, candidate, is_resolvable, [(target_slice, *match)]
                )

    def _close(
        self,
        row: int,
        source_row: int,
        is_resolvable: np.ndarray,
        parts: Iterable[tuple],
    ) -> Iterator[dict]:
        """Mark `is_resolvable` shingles in the verified `parts` as resolved and yield their matches to `source_row`."""
        starts = self.starts[row]
        ends = self.ends[row]
        doc_ids = self.windows["doc_id"]
        for target_slice, source_slice, similarity in parts:
            if len(
                resolved := target_slice.start
                + np.flatnonzero(is_resolvable[target_slice])
            ):
                self.is_open[row, resolved] = False
                yield {
                    "doc_id": doc_ids[row],
                    "start": starts[target_slice.start],
                    "end": ends[target_slice.stop - 1],
                    "source_id": doc_ids[source_row],
                    "source_start": self.starts[source_row, source_slice.start],
                    "source_end": self.ends[source_row, source_slice.stop - 1],
                    "n_words": target_slice.stop
                    - target_slice.start
                    + self.likeness.shingle_words
                    - 1,
                    "similarity": similarity,
                    "source_window": self.windows["start"][source_row],
                    "shingles": starts[resolved].tolist(),
                }

    def _places_in(self, row: int, other_rows: np.ndarray | int) -> np.ndarray:
        """Map each shingle of `other_rows` to one of its positions in window `row`, or to `ABSENT`."""
        shingle_ids = self.lows[row, : self.sizes[row]].astype(np.intp)
        self._places[shingle_ids] = np.arange(len(shingle_ids))
        positions = self._places.take(self.lows[other_rows])
        self._places[shingle_ids] = ABSENT
        return positions

    def _may_close(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Check whether each window's shingles at `positions` could form a similar passage with an unresolved shingle."""
        if not len(rows):
            return np.zeros(0, dtype=bool)
        is_present = np.zeros((len(rows), positions.shape[1] - ABSENT), dtype=bool)
        np.put_along_axis(is_present, positions, True, axis=1)
        is_present[:, ABSENT] = False
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        is_shared = np.take_along_axis(
            is_present,
            np.stack([self._places_in(row, row) for row in unique_rows])[inverse],
            axis=1,
        )
        return (self._may_be_alike(rows, is_shared) & self.is_open[rows]).any(axis=1)

    def _may_be_alike(
        self, rows: np.ndarray | int, is_shared: np.ndarray
    ) -> np.ndarray:
        return _may_be_alike(
            is_shared, self.single[rows], self.fresh[rows], self.likeness
        )

    def _partners(self, row: int) -> np.ndarray:
        """Return, in order, all earlier windows that may contain an unresolved shingle of `row` in a similar passage."""
        earlier_rows = np.arange(
            self.cell_start[row], self.document_start[row], dtype=np.int32
        )
        if len(earlier_rows) <= _FEW_CANDIDATES_THRESHOLD:
            return earlier_rows
        probes = self._probes(row)
        counts = self.earlier[row, probes]
        if 2 * counts.max(initial=0) > len(earlier_rows):
            return earlier_rows
        return _distinct(self.holders[ranges(self.lows[row, probes], counts)])

    def _probes(self, row: int) -> np.ndarray:
        """Return positions of rare shingles. Candidates must contain one, so boilerplate alone yields no candidates.

        Uses the cheapest valid probe set: the unresolved shingles, those outside a range too short to be a passage,
        or all but the most frequent shingles, provided those cannot form a passage on their own.
        """
        counts = self.earlier[row]
        is_unresolved = self.is_open[row]
        skip_length = self.likeness.min_shingles - 1
        prefix_sums = lengths_to_bounds(counts)
        is_outside = np.ones(len(counts), dtype=bool)
        skip_start = np.argmax(
            prefix_sums[skip_length:] - prefix_sums[: len(prefix_sums) - skip_length]
        )
        is_outside[skip_start : skip_start + skip_length] = False

        frequency_masks = (
            counts > 1 << np.arange(int(counts.max()).bit_length() + 1)[:, None]
        )
        for is_frequent, may_match in zip(
            frequency_masks, self._may_be_alike(row, frequency_masks) & is_unresolved
        ):
            if self.has_repeats[row] and may_match.any():
                may_match &= _filter_shared_shingles(
                    is_frequent, self.previous[row], self.likeness
                )
            if not may_match.any():
                break
        positions = self._places_in(row, row)
        probe_sets = (
            _distinct(positions[mask & (counts > 0)])
            for mask in (is_unresolved, is_outside, ~is_frequent)
        )
        return min(probe_sets, key=lambda probes: counts[probes].sum())


def _gather_padded_rows(
    values: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a row of `width` values for each offset in `starts`, zero-padded past the end."""
    return np.lib.stride_tricks.sliding_window_view(
        np.append(values, np.zeros(width, values.dtype)), width
    )[starts]


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort`, sped up by presorting the high bits with the indices packed into the low bits."""
    bits = len(hashes).bit_length()
    order = (
        np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)).view(
            np.int64
        )
        & (1 << bits) - 1
    )
    return order[np.argsort(hashes[order], kind="stable")]


def _is_unique_in_row(values: np.ndarray) -> np.ndarray:
    """Return a mask of the 16-bit values that occur exactly once in their row."""
    sorted_keys = np.sort(
        values.astype(np.int64) << 32 | np.arange(values.shape[1]), axis=1
    )
    rows, cols = np.nonzero(np.diff(sorted_keys >> 32, axis=1) == 0)
    is_unique = np.ones(values.shape, dtype=bool)
    is_unique[rows, sorted_keys[rows, [cols, cols + 1]] & 0xFFFFFFFF] = False
    return is_unique


def _filter_shared_shingles(
    is_shared: np.ndarray, previous: np.ndarray, likeness: SimilarityOptions
) -> np.ndarray:
    """Restrict a context's `is_shared` mask to passages in which enough of the distinct shingles are shared.

    `previous` maps each position to the previous occurrence of its shingle, or -1. Adding shared shingles never
    lowers a passage's score, so only passages that begin at the start of a shared run are checked.
    """
    starts = np.flatnonzero(is_shared & ~np.append(False, is_shared[:-1]))[:, None]
    positions = np.arange(len(is_shared))
    is_new = (previous < starts) & (starts <= positions)
    scores = np.cumsum(is_new * (is_shared - likeness.similarity), axis=1)
    is_valid_end = (
        is_shared & (scores > -1e-9) & (positions >= starts + likeness.min_shingles - 1)
    )
    last_ends = np.where(is_valid_end, positions, -1).max(axis=1, keepdims=True)
    return is_shared & ((starts <= positions) & (positions <= last_ends)).any(axis=0)


def _may_be_alike(
    is_shared: np.ndarray,
    is_unique: np.ndarray,
    has_unique_bigram: np.ndarray,
    likeness: SimilarityOptions,
) -> np.ndarray:
    """Flag each row's shingles that could be in a similar passage if a source has at most those in `is_shared`.

    This filter has no false negatives because it applies only two penalties. The first is for a shingle that is unique
    in its row and not shared. The second is for an extra shingle that the source must contain: every bigram in a
    range ends a shingle, except for the first `lag` bigrams. If a shared shingle starts with a bigram that is
    unique in its row, the only target shingle that ends with that bigram is `lag` positions earlier.
    """
    width = is_shared.shape[1]
    span = likeness.min_shingles - 1
    lag = max(likeness.shingle_words - 2, 0)
    scale = np.int32(1000)
    penalty = np.int32(1000 * likeness.similarity)
    sentinel = np.iinfo(np.int32).max
    padding = np.zeros((len(is_shared), lag), dtype=bool)
    shares_unique_bigram = is_shared & has_unique_bigram
    lagged_shared = np.hstack([padding, is_shared])[:, :width]
    scores = (scale - penalty) * is_shared - penalty * (
        is_unique & ~is_shared | shares_unique_bigram & ~lagged_shared
    )
    prefix_sums = np.cumsum(scores, axis=1, dtype=np.int32)
    boundary_penalties = penalty * np.hstack(
        [shares_unique_bigram & lagged_shared, padding]
    )
    baseline = sum(
        (
            boundary_penalties[:, offset : offset + width]
            for offset in range(min(lag, span + 1))
        ),
        prefix_sums - scores - penalty * lag,
    )
    start_scores = np.where(is_shared, baseline, sentinel)
    end_scores = np.where(is_shared, prefix_sums, -sentinel)
    max_end_scores = np.maximum.accumulate(end_scores[:, ::-1], axis=1)[:, ::-1]
    is_valid_start = np.zeros_like(is_shared)
    is_valid_end = np.zeros_like(is_shared)
    is_valid_start[:, : width - span] = (
        start_scores[:, : width - span] <= max_end_scores[:, span:]
    )
    is_valid_end[:, span:] = (
        np.minimum.accumulate(start_scores, axis=1)[:, : width - span]
        <= end_scores[:, span:]
    )
    before_last_end = np.logical_or.accumulate(is_valid_end[:, ::-1], axis=1)[:, ::-1]
    return (
        is_shared & np.logical_or.accumulate(is_valid_start, axis=1) & before_last_end
    )


def _verify_candidates(likeness: SimilarityOptions, batches: Batches) -> Batches:
    overlap = likeness.shingle_words - 1
    text_columns = ("text", "source_text")
    batches_with_bounds = (
        (batch, sum(Texts.of(batch[name]).bounds for name in text_columns))
        for batch in batches
    )
    for rows in (
        batch[chunk]
        for batch, bounds in batches_with_bounds
        for chunk in chunk_slices(bounds, CHUNK_BYTES)
    ):
        sides = [
            _hash_shingles(Texts.of(rows[name]), likeness) for name in text_columns
        ]
        pairs = []
        for row_idx, row in enumerate(
            rows.select(["doc_id", "offset", "source_id", "source_offset"]).to_pylist()
        ):
            target, source = (
                hashes[words.bounds[row_idx] : words.bounds[row_idx + 1] - overlap]
                for words, hashes in sides
            )
            for *slices, similarity in _find_similar_ranges(target, source, likeness):
                pair = row | {
                    "n_words": slices[0].stop - slices[0].start + overlap,
                    "similarity": similarity,
                }
                for side, (words, _), shingle_slice in zip(
                    ("", "source_"), sides, slices
                ):
                    first_word = words.bounds[row_idx]
                    shift = row[f"{side}offset"] - words.starts[first_word]
                    pair[f"{side}start"] = (
                        shift + words.starts[first_word + shingle_slice.start]
                    )
                    pair[f"{side}end"] = (
                        shift
                        + words.ends[first_word + shingle_slice.stop + overlap - 1]
                    )
                pairs.append(pair)
        yield pa.RecordBatch.from_pylist(pairs, _PAIR_SCHEMA)


def _find_similar_ranges(
    target: np.ndarray, source: np.ndarray, likeness: SimilarityOptions
) -> Iterator[tuple[slice, slice, float]]:
    """Yield (target slice, source slice, similarity) for similar ranges of two shingle sequences.

    A range starts and ends with a shared shingle. If it matches no source range, it is split at its widest gap
    and retried; if it has no gap, its exact matches are emitted first. A split can fall inside an edited
    passage, so a final pass retries the unmatched fragments together with their neighbors.
    """
    if np.array_equal(target, source):
        yield slice(0, len(target)), slice(0, len(target)), 1.0
        return
    comparison = _Comparison(target, source, likeness)
    is_matched = np.zeros(len(target), dtype=bool)
    stack = [comparison.shared]
    while stack:
        shared_positions = stack.pop()
        if (
            is_matched[shared_positions].all()
            or shared_positions[-1] - shared_positions[0] + 1 < likeness.min_shingles
        ):
            continue
        target_slice = slice(shared_positions[0], shared_positions[-1] + 1)
        if match := comparison.source_range(target_slice):
            is_matched[target_slice] = True
            yield target_slice, *match
        elif len(shared_positions) > 1:
            gaps = np.diff(shared_positions)
            if gaps.max() == 1:
                for run, source_run in comparison.equal_runs(target_slice):
                    if not is_matched[run].all():
                        is_matched[run] = True
                        yield run, source_run, 1.0
            widest_gaps = np.flatnonzero(gaps == gaps.max())
            stack += np.split(
                shared_positions, [widest_gaps[len(widest_gaps) // 2] + 1]
            )
    for target_slice in comparison.stretches_outside(is_matched):
        if not is_matched[target_slice].any() and (
            match := comparison.source_range(target_slice)
        ):
            is_matched[target_slice] = True
            yield target_slice, *match


class _Comparison:
    """Index over two shingle sequences for finding ranges of `source` that match ranges of `target`."""

    def __init__(
        self, target: np.ndarray, source: np.ndarray, likeness: SimilarityOptions
    ):
        vocabulary, shingle_ids = np.unique(
            np.concatenate([target, source]), return_inverse=True
        )
        self.own = shingle_ids[: len(target)]
        self.source = shingle_ids[len(target) :]
        self.likeness = likeness
        self.counts = np.bincount(self.source, minlength=len(vocabulary))
        self.by_shingle, self.bounds = np.argsort(
            self.source, kind="stable"
        ), lengths_to_bounds(self.counts)
        self.shared = np.flatnonzero(self.counts[self.own])

    def source_range(self, target_slice: slice) -> tuple[slice, float] | None:
        """Return a source range similar to `target_slice` and its similarity, or None if there is no match."""
        target_set = _distinct(self.own[target_slice])
        threshold = self.likeness.similarity
        max_common = np.count_nonzero(self.counts[target_set])
        if max_common / len(target_set) < threshold:
            return None
        positions = np.sort(
            self.by_shingle[ranges(self.bounds[target_set], self.counts[target_set])]
        )
        previous, distinct_counts = self._occurrences
        extra_counts = distinct_counts[positions] - np.cumsum(previous[positions] < 0)
        scores = np.arange(len(positions)) - threshold * extra_counts
        if (scores - np.minimum.accumulate(scores)).max() + 1 < threshold * len(
            target_set
        ) - 1e-6:
            return None
        matches = _find_densest_run(positions)
        densest_slice = slice(matches[0], matches[-1] + 1)
        n_common = len(_distinct(self.source[matches]))
        source_set = _distinct(self.source[densest_slice])
        if (
            similarity := n_common / (len(target_set) + len(source_set) - n_common)
        ) >= threshold:
            return densest_slice, similarity

        # The best range begins at the start of a run of matches and ends before it has too many non-matching shingles.
        run_starts = run_bounds(positions - np.arange(len(positions)))[:-1]
        ends = np.searchsorted(
            extra_counts,
            extra_counts[run_starts] + max_common / threshold - len(target_set) + 1,
        )
        has_enough_matches = (ends - run_starts) / len(target_set) >= threshold
        for run_start, end in zip(
            run_starts[has_enough_matches], ends[has_enough_matches]
        ):
            start = positions[run_start]
            matches = positions[run_start:end]
            is_new = previous[start : matches[-1] + 1] < start
            n_common = np.cumsum(is_new[matches - start])
            similarities = n_common / (
                len(target_set) + np.cumsum(is_new)[matches - start] - n_common
            )
            if similarities[best := np.argmax(similarities)] >= threshold:
                return slice(start, matches[best] + 1), similarities[best]
        return None

    def equal_runs(self, target_slice: slice) -> Iterator[tuple[slice, slice]]:
        """Yield identical (target, source) ranges covering every passage in `target_slice` that has an exact match."""
        length, end = self.likeness.min_shingles, 0
        for start in target_slice.start + np.flatnonzero(
            self._copied_from[target_slice.start : target_slice.stop - length + 1] >= 0
        ):
            if start + length > end:
                source_start = self._copied_from[start]
                size = min(target_slice.stop - start, len(self.source) - source_start)
                size = np.argmin(
                    np.append(
                        self.own[start : start + size]
                        == self.source[source_start : source_start + size],
                        False,
                    )
                )
                if size >= length:
                    end = start + size
                    yield slice(start, end), slice(source_start, source_start + size)

    def stretches_outside(self, is_matched: np.ndarray) -> Iterator[slice]:
        """Yield ranges from one run of unmatched shared shingles to another, up to the context length."""
        unmatched = self.shared[~is_matched[self.shared]]
        runs = run_bounds(unmatched - np.arange(len(unmatched)))
        starts = unmatched[runs[:-1]]
        ends = unmatched[runs[1:] - 1] + 1
        lows = np.searchsorted(ends, starts + self.likeness.min_shingles)
        highs = np.searchsorted(
            ends, starts + 2 * self.likeness.reach + 1, side="right"
        )
        return (
            slice(start, end)
            for start, low, high in zip(starts, lows, highs)
            for end in ends[low:high][::-1]
        )

    @cached_property
    def _occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """The previous occurrence of each source position's shingle (or -1), and the cumulative distinct count."""
        previous = np.full(len(self.source), -1)
        repeat_idx = np.flatnonzero(np.diff(self.source[self.by_shingle]) == 0)
        previous[self.by_shingle[repeat_idx + 1]] = self.by_shingle[repeat_idx]
        return previous, np.cumsum(previous < 0)

    @cached_property
    def _copied_from(self) -> np.ndarray:
        """The first source position with the same hash as each minimum-length target passage, or -1."""
        length = self.likeness.min_shingles
        target_hashes, source_hashes = (
            hash_ngrams(mix64(side.astype(np.uint64) + 1), length)
            for side in (self.own, self.source)
        )
        unique_hashes, first_positions = np.unique(source_hashes, return_index=True)
        lookup_idx = np.minimum(
            np.searchsorted(unique_hashes, target_hashes), len(unique_hashes) - 1
        )
        return np.where(
            unique_hashes[lookup_idx] == target_hashes, first_positions[lookup_idx], -1
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _find_densest_run(positions: np.ndarray) -> np.ndarray:
    """Return the subarray of ascending `positions` that maximizes included minus skipped positions."""
    scores = 2 * np.arange(len(positions)) - positions
    last = np.argmax(scores - np.minimum.accumulate(scores))
    return positions[np.argmin(scores[: last + 1]) : last + 1]
