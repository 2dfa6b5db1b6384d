"""Utilities for 64-bit hashes: a bounded-size broadcast membership filter and corpus-wide duplicate detection."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import Texts, run_bounds
from touchledger.llm.corpus import Batches, iter_complete_groups

Hasher = Callable[[Batches], Iterator[np.ndarray]]

# Approximate number of hashes a task buffers and sorts before writing them to the shuffle.
HASHES_PER_RUN = 1 << 20
BUCKETS_PER_PARTITION = 4

# The bitmap uses 2 ** 12 bits per member, capped at 2 ** 28 bits (32 MiB) in total.
SPARE_BITS = 12
MAX_BITS = 28


@dataclass(frozen=True)
class HashSet:
    """An approximate membership filter, stored as a broadcast bitmap indexed by the leading `bits` of each hash.

    There are no false negatives. The false positive rate is at most members / 2 ** bits, so callers must
    verify matches.
    """

    words: Broadcast
    bits: int

    @classmethod
    def of(cls, df: DataFrame) -> "HashSet":
        """Build the filter from the `hash` column. The input is read twice."""
        bits = min(df.count().bit_length() + SPARE_BITS, MAX_BITS)
        bit_positions = df.select(
            F.shiftrightunsigned("hash", 64 - bits).cast("int").alias("place")
        )
        nonzero_words = (
            bit_positions.groupBy(F.shiftright("place", 6))
            .agg(F.expr("bit_or(shiftleft(1L, place & 63))"))
            .toArrow()
        )
        bitmap = np.zeros(1 << (bits - 6), dtype="<i8")
        bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(bitmap), bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bit_positions = (hashes >> (64 - self.bits)).view(np.int64)
        return (
            self.words.value.view(np.uint8)[bit_positions >> 3]
            >> (bit_positions & 7).astype(np.uint8)
        ) & 1 == 1


def find_duplicate_hashes(df: DataFrame, hashes_of: Hasher) -> DataFrame:
    """Return each signed `hash` that `hashes_of` yields more than once across all rows of `df`.

    Hashes are shuffled as one packed row per bucket and sorted run, with at most two copies of each hash per row.
    The bucket count scales with the input, so each bucket holds a fraction of one input partition's output.
    """
    num_partitions = max(
        df.rdd.getNumPartitions(),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    packed = df.mapInArrow(
        partial(_pack_hashes, hashes_of, BUCKETS_PER_PARTITION * num_partitions),
        "bucket long, run binary",
    )
    return (
        packed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_find_bucket_duplicates, "hash long")
    )


def _pack_hashes(hashes_of: Hasher, buckets: int, batches: Batches) -> Batches:
    for run in _iter_sorted_runs(hashes_of(batches)):
        run = np.append(run[:2], run[2:][run[2:] != run[:-2]])
        bucket_ids = ((run >> 32) * buckets >> 32).view(np.int64)
        bounds = run_bounds(bucket_ids)
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bounds[:-1]],
                "run": Texts(run.view(np.uint8), 8 * bounds).to_arrow(),
            }
        )


def _iter_sorted_runs(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk.view(np.uint64))
        if (size := size + len(chunk)) >= HASHES_PER_RUN:
            yield np.sort(np.concatenate(buffer))
            buffer, size = [], 0
    if size:
        yield np.sort(np.concatenate(buffer))


def _find_bucket_duplicates(batches: Batches) -> Batches:
    for buckets in iter_complete_groups(batches, "bucket"):
        hashes, counts = np.unique(
            np.frombuffer(b"".join(buckets["run"]), np.int64), return_counts=True
        )
        yield pa.record_batch({"hash": hashes[counts > 1]})
