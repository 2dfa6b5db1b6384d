"""Exact substring deduplication: remove byte spans that occur in an earlier document, using suffix sorting.

Building a Burrows-Wheeler transform (BWT) column by column takes one step per symbol of the longest string, and
a single BWT cannot be distributed across machines. Documents are therefore split into short fragments, which are
partitioned by anchor into buckets of bounded size (see `fragments`). Equal windows always land in the same
bucket. There, a collection BWT is built over the fragments (see `collection_bwt`), in which a run of suffixes
sharing a window-length prefix contains all occurrences of that window.

Three optimizations limit data volume and skew:

- Identical fragments are shuffled and sorted once, under their smallest document id. Later copies are repeats.
- A fragment is not sorted unless a different fragment shares its anchor and the adjacent bytes.
- Fragments with a very frequent anchor are partitioned per window, which spreads them across all buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import lengths_to_bounds, mix64, run_bounds, chunk_slices
from touchledger.llm.corpus import (
    Batches,
    prepare_corpus_texts,
    materialize,
    iter_text_chunks,
    split_texts,
)
from touchledger.llm.dedup.collection_bwt import build_bwt, iter_suffix_ranks
from touchledger.llm.dedup.fragments import Fragments, FragmentShape
from touchledger.llm.hash_sets import HashSet
from touchledger.llm.spans import remove_spans, merge_spans
from touchledger.storage.folders import get_shared_root

WINDOW_BYTES = 50

_PACKED_BLOCK_SCHEMA = "bucket long, rows int, content binary"
_SPAN_SCHEMA = "doc_id long, start long, end long"


@dataclass(frozen=True)
class PartitionOptions:
    """Tuning options for partitioning the work. None of them affects the result.

    `passes` trades extra corpus scans for lower disk usage, since each pass shuffles only a subset of the anchors.
    A task writes to at most `fan_out` buckets so that its blocks stay large enough to compress; larger bucket
    counts use multiple shuffle stages.
    """

    bucket_fragments: int = 1 << 18
    transform_fragments: int = 1 << 15
    piece_bytes: int = 1 << 19
    fan_out: int = 512
    passes: int = 2
    sample_one_in: int = 256


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    layout: PartitionOptions = PartitionOptions(),
) -> DataFrame:
    """Remove every sequence of `window` consecutive bytes that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, the removed byte `spans` and the `kept` bytes for each document. The kept bytes
    may end mid-character. Windows are matched against the original input and never cross document boundaries.
    Repeats within a single document are not removed.

    The corpus rules apply (see `llm.corpus`): nothing is removed from null, empty or short texts, duplicate rows
    count as one document rather than a repeat, rows without an id and extra columns are ignored, and empty input
    gives empty output. Texts are searched in full regardless of length.
    """
    texts = prepare_corpus_texts(documents)
    return remove_spans(
        texts,
        materialize(
            merge_spans(_find_repeated_spans(texts, FragmentShape(window), layout))
        ),
    )


def _find_repeated_spans(
    texts: DataFrame, shape: FragmentShape, layout: PartitionOptions
) -> DataFrame:
    pieces = split_texts(
        texts.filter(F.length("text") >= shape.window),
        layout.piece_bytes,
        shape.window - 1,
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    num_buckets = math.ceil(
        1.5 * total_bytes / shape.choices / layout.passes / layout.bucket_fragments
    )
    buckets_per_stage = [num_buckets]
    while buckets_per_stage[0] > layout.fan_out:
        buckets_per_stage.insert(0, math.ceil(buckets_per_stage[0] / layout.fan_out))
    num_partitions = min(
        num_buckets,
        max(
            layout.fan_out,
            int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
    )
    frequent_anchors = _find_frequent_anchors(pieces, shape, layout)
    folder = get_shared_root(texts.sparkSession)

    span_dfs = []
    for pass_index in range(layout.passes):
        partitioner = _FragmentPartitioner(shape, layout, frequent_anchors, pass_index)
        # Sorting keeps the output deterministic when a task is retried.
        blocks = pieces.sortWithinPartitions("doc_id", "offset").mapInArrow(
            partial(partitioner.cut, buckets_per_stage[0]), _PACKED_BLOCK_SCHEMA
        )
        for coarse_buckets, fine_buckets in pairwise(buckets_per_stage):
            salt = F.pmod(
                F.xxhash64("content"), F.lit(math.ceil(num_buckets / coarse_buckets))
            )
            shuffled = blocks.repartition(
                num_partitions, "bucket", salt
            ).sortWithinPartitions("bucket", "content")
            blocks = shuffled.mapInArrow(
                partial(partitioner.deal_again, fine_buckets), _PACKED_BLOCK_SCHEMA
            )
        shuffled = blocks.repartitionById(
            num_partitions, F.pmod("bucket", F.lit(num_partitions)).cast("int")
        )
        shuffled = shuffled.sortWithinPartitions("bucket")
        span_dfs.append(
            materialize(
                shuffled.mapInArrow(
                    partial(_search_buckets, shape, layout, folder), _SPAN_SCHEMA
                )
            )
        )
    return reduce(DataFrame.union, span_dfs)


def _find_frequent_anchors(
    pieces: DataFrame, shape: FragmentShape, layout: PartitionOptions
) -> HashSet:
    """Estimate from a sample which anchors would fill a BWT on their own. This only affects performance."""

    def hash_anchors(batches: Batches) -> Batches:
        for fragments in _extract_fragments(shape, layout, batches):
            yield pa.record_batch({"hash": fragments.anchor_hashes().view(np.int64)})

    sample = pieces.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(layout.sample_one_in)) == 0
    )
    counts = sample.mapInArrow(hash_anchors, "hash long").groupBy("hash").count()
    return HashSet.of(
        materialize(
            counts.filter(
                F.col("count") * layout.sample_one_in >= layout.transform_fragments
            )
        )
    )


def _extract_fragments(
    shape: FragmentShape, layout: PartitionOptions, batches: Batches
) -> Iterator[Fragments]:
    for rows, texts in iter_text_chunks(batches, layout.piece_bytes):
        yield Fragments.cut(
            shape, texts, rows["doc_id"].to_numpy(), rows["offset"].to_numpy()
        )


@dataclass(frozen=True)
class _FragmentPartitioner:
    """Packs the fragments of one pass (index `share`) into compressed blocks, one per bucket.

    Repeats found during partitioning are forwarded as blocks of spans with negative bucket ids.
    """

    shape: FragmentShape
    layout: PartitionOptions
    frequent: HashSet
    share: int

    def cut(self, num_buckets: int, batches: Batches) -> Batches:
        all_fragments = _extract_fragments(self.shape, self.layout, batches)
        pass_fragments = (
            chunk[chunk.anchor_hashes() % self.layout.passes == self.share]
            for chunk in all_fragments
        )
        for fragments in _batch_fragments(
            pass_fragments, self.layout.bucket_fragments // 2
        ):
            is_frequent = self.frequent.may_hold(fragments.anchor_hashes())
            yield from self._deal(fragments[~is_frequent], num_buckets)
            skewed, spans = fragments[is_frequent].collapse()
            yield _pack_spans(spans, num_buckets)
            for rows in chunk_slices(
                lengths_to_bounds(skewed.lengths - self.shape.window + 1),
                self.layout.bucket_fragments,
            ):
                yield from self._deal(skewed[rows].single_windows(), num_buckets)

    def deal_again(self, num_buckets: int, batches: Batches) -> Batches:
        for are_spans, blocks in groupby(
            _iter_rows(batches), key=lambda block: block["bucket"] < 0
        ):
            if are_spans:
                yield from (
                    _pack_spans(_unpack(block, 0)[0], num_buckets) for block in blocks
                )
                continue
            chunks = (_unpack_fragments(self.shape, block) for block in blocks)
            for fragments in _batch_fragments(
                chunks, self.layout.bucket_fragments // 2
            ):
                yield from self._deal(fragments, num_buckets)

    def _deal(self, fragments: Fragments, num_buckets: int) -> Batches:
        fragments, spans = fragments.collapse()
        yield _pack_spans(spans, num_buckets)
        hashes = fragments.anchor_hashes()
        is_frequent = self.frequent.may_hold(hashes)
        hashes[is_frequent] = fragments[is_frequent].last_window_hashes()
        locations = np.stack([fragments.doc_ids, fragments.ends, fragments.leads])
        yield _pack_by_bucket(
            _assign_buckets(hashes, num_buckets), locations, fragments.cells
        )


def _batch_fragments(
    chunks: Iterator[Fragments], batch_size: int
) -> Iterator[Fragments]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + len(chunk)) >= batch_size:
            yield Fragments.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield Fragments.concatenate(buffer)


def _search_buckets(
    shape: FragmentShape, layout: PartitionOptions, folder: str, batches: Batches
) -> Batches:
    for bucket_id, blocks in groupby(
        _iter_rows(batches), key=lambda block: block["bucket"]
    ):
        if bucket_id < 0:
            span_batches = (_unpack(block, 0)[0] for block in blocks)
        else:
            span_batches = _search_bucket(
                (_unpack_fragments(shape, block) for block in blocks), layout, folder
            )
        yield from (
            pa.record_batch(list(spans), ["doc_id", "start", "end"])
            for spans in span_batches
        )


def _search_bucket(
    chunks: Iterator[Fragments], layout: PartitionOptions, folder: str
) -> Iterator[np.ndarray]:
    """Yield the repeated spans in one bucket.

    Every task may send a copy of the same fragment, so an oversized bucket is deduplicated incrementally.
    """
    fragment_batches = _batch_fragments(chunks, 2 * layout.bucket_fragments)
    fragments = next(fragment_batches)
    for batch in fragment_batches:
        fragments, spans = Fragments.concatenate([fragments, batch]).collapse()
        yield spans
    fragments, spans = fragments[
        _group_duplicate_hashes(fragments.anchor_hashes())[0]
    ].collapse()
    yield spans

    content_ids, _ = fragments.kinds()
    distinct = fragments[np.unique(content_ids, return_index=True)[1]]
    context_rows, context_hashes = distinct.context_hashes()
    candidates = np.unique(context_rows[_group_duplicate_hashes(context_hashes)[0]])
    grouped_indices, group_bounds = _group_duplicate_hashes(
        distinct[candidates].anchor_hashes()
    )
    is_repeated = np.zeros((len(distinct), fragments.shape.choices), dtype=bool)
    for group_slice in chunk_slices(group_bounds, layout.transform_fragments):
        rows = candidates[
            grouped_indices[
                group_bounds[group_slice.start] : group_bounds[group_slice.stop]
            ]
        ]
        is_repeated[rows] = _flag_repeated_windows(distinct[rows], folder)
    # All windows of a fragment overlap, so its repeated windows form a single span.
    has_repeat = is_repeated.any(axis=1)[content_ids]
    fragments = fragments[has_repeat]
    is_repeated = is_repeated[content_ids[has_repeat]]
    starts = (
        fragments.ends
        - fragments.leads
        - fragments.shape.width
        + is_repeated[:, ::-1].argmax(axis=1)
    )
    yield np.stack(
        [fragments.doc_ids, starts, fragments.ends - is_repeated.argmax(axis=1)]
    )


def _flag_repeated_windows(fragments: Fragments, folder: str) -> np.ndarray:
    """Flag each window, indexed from its fragment's end, that also occurs in a fragment with a smaller document id."""
    window = fragments.shape.window
    bwt = build_bwt(fragments.cells, fragments.lengths, folder)
    run_ids = np.cumsum(bwt["lcp"] < window)
    suffixes = [
        suffix
        for suffix in iter_suffix_ranks(bwt, fragments.lengths)
        if suffix[0] >= window
    ]
    min_doc_ids = np.full(run_ids[-1] + 1, np.iinfo(np.int64).max)
    for _, rows, ranks in suffixes:
        np.minimum.at(min_doc_ids, run_ids[ranks], fragments.doc_ids[rows])
    is_repeated = np.zeros((len(fragments), fragments.shape.choices), dtype=bool)
    for length, rows, ranks in suffixes:
        is_repeated[rows, length - window] = (
            min_doc_ids[run_ids[ranks]] < fragments.doc_ids[rows]
        )
    return is_repeated


def _group_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of hashes that occur more than once, grouped by hash, and the group bounds."""
    order = np.argsort(hashes)
    sizes = np.diff(run_bounds(hashes[order]))
    return order[np.repeat(sizes > 1, sizes)], lengths_to_bounds(sizes[sizes > 1])


def _assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition the hashes, so that each coarse bucket maps to only a few finer buckets."""
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _pack_spans(spans: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack all `spans` into one block, with a negative bucket id derived from the first span's hash."""
    bucket_id = -1 - _assign_buckets(
        mix64(spans[:, :1].sum(axis=0).view(np.uint64)), num_buckets
    )
    return _pack_by_bucket(
        np.resize(bucket_id, spans.shape[1]),
        spans,
        np.empty((spans.shape[1], 0), dtype=np.uint8),
    )


def _pack_by_bucket(
    bucket_ids: np.ndarray, locations: np.ndarray, cells: np.ndarray
) -> pa.RecordBatch:
    """Serialize items into one compressed block per bucket.

    Each item has three integers in `locations`, starting with its document id, and one row of `cells`. Ids are
    delta-encoded and all integers are split into byte planes to improve compression.
    """
    order = np.argsort(bucket_ids, kind="stable")
    codec = pa.Codec("zstd")
    bounds = run_bounds(bucket_ids[order])
    payloads = []
    for start, end in pairwise(bounds.tolist()):
        bucket_locations = locations.take(order[start:end], axis=1)
        bucket_cells = cells.take(order[start:end], axis=0)
        bucket_locations[0] = np.diff(bucket_locations[0], prepend=0)
        planes = bucket_locations.view(np.uint8).reshape(-1, 8).T
        payloads.append(
            codec.compress(planes.tobytes() + bucket_cells.tobytes(), asbytes=True)
        )
    columns = [
        bucket_ids[order[bounds[:-1]]],
        np.diff(bounds).astype(np.int32),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "rows", "content"])


def _unpack(block: dict, cell_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    num_rows = block["rows"]
    payload = np.frombuffer(
        pa.decompress(block["content"], num_rows * (3 * 8 + cell_bytes), "zstd"),
        np.uint8,
    )
    planes, cells = np.split(payload, [3 * 8 * num_rows])
    locations = planes.reshape(8, -1).T.copy().view(np.int64).reshape(3, num_rows)
    locations[0] = np.cumsum(locations[0])
    return locations, cells.reshape(num_rows, cell_bytes)


def _unpack_fragments(shape: FragmentShape, block: dict) -> Fragments:
    locations, cells = _unpack(block, shape.width + 2)
    return Fragments(shape, cells, *locations)
