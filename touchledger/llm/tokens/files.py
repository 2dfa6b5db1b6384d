"""Read and write a corpus as a single sharded array of token ids, sorted by ascending `doc_id`.

Folder layout:

- `<shard>.ids`: raw little-endian token ids, two bytes each if the vocabulary fits and four otherwise, suitable
  for memory mapping. Concatenating the shards in name order gives the global array.
- `<shard>.index`: a header, followed by the document boundaries and document ids, both Elias-Fano encoded.
- `manifest`: a Parquet table listing each shard and its `start` offset in the global array. It is written last,
  so a folder without it is incomplete.

A shard is named after its first and last document, which determine its content. Task retries therefore write
the same files.
"""

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.llm.arrays import (
    CHUNK_BYTES,
    MemoizedArrayFunction,
    lengths_to_bounds,
    flatten_lists,
    list_array,
    packed_lists,
    chunk_slices,
)
from touchledger.llm.corpus import (
    Batches,
    prepare_corpus_texts,
    materialize,
    iter_text_chunks,
)
from touchledger.llm.tokens.elias_fano import EliasFano
from touchledger.llm.tokens.loading import Loader, make_tokenizer_loader
from touchledger.storage.folders import list_names, qualify_path
from touchledger.storage.task_files import TaskFolder

SHARD_TOKENS = 1 << 23

_MAGIC = b"TOKIDX01"
# Header fields: magic bytes, bytes per token id, and first document id.
_HEADER_FORMAT = "<8sBq"
_MANIFEST_SCHEMA = "shard string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"


@dataclass(frozen=True)
class ShardIndex:
    """Maps a shard's documents to token ranges. Document `i` spans `boundaries[i]` to `boundaries[i + 1]`."""

    id_width: int
    first_doc_id: int
    boundaries: EliasFano
    doc_id_steps: EliasFano

    @classmethod
    def of(
        cls, id_width: int, doc_ids: np.ndarray, lengths: np.ndarray
    ) -> "ShardIndex":
        relative_doc_ids = EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64))
        return cls(
            id_width,
            int(doc_ids[0]),
            EliasFano.encode(lengths_to_bounds(lengths)),
            relative_doc_ids,
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "ShardIndex":
        stream = io.BytesIO(content)
        magic, id_width, first_doc_id = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        if magic != _MAGIC:
            raise ValueError("not the index of a token shard")
        return cls(
            id_width, first_doc_id, EliasFano.read(stream), EliasFano.read(stream)
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, _MAGIC, self.id_width, self.first_doc_id)
        return header + self.boundaries.to_bytes() + self.doc_id_steps.to_bytes()

    def doc_ids(self, doc_indices: np.ndarray) -> np.ndarray:
        return self.doc_id_steps.take(doc_indices).view(np.int64) + self.first_doc_id

    def offsets(self, doc_indices: np.ndarray) -> np.ndarray:
        return self.boundaries.take(doc_indices).view(np.int64)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize documents into a new or empty `folder`, appending `end_id` to each, and return the manifest.

    A shard is flushed once it reaches `shard_tokens` ids, and documents are never split across shards. The corpus
    rules apply (see `llm.corpus`): null or empty text produces only `end_id`, duplicate rows are written once, rows
    without an id and extra columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    write = partial(
        _write_shards,
        make_tokenizer_loader(tokenizer_path),
        qualify_path(spark, folder),
        end_id,
        shard_tokens,
    )
    sorted_docs = (
        prepare_corpus_texts(documents, valid=True)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = materialize(
        sorted_docs.mapInArrow(write, _MANIFEST_SCHEMA).withColumn(
            "task", F.spark_partition_id()
        )
    )

    # This window is unpartitioned, but it only processes one row per task.
    prefix_window = Window.orderBy("first_doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    task_totals = shards.groupBy("task").agg(
        F.min("first_doc_id").alias("first_doc_id"), F.sum("n_tokens").alias("total")
    )
    task_offsets = task_totals.select(
        "task", F.coalesce(F.sum("total").over(prefix_window), F.lit(0)).alias("shift")
    )
    manifest = (
        shards.join(task_offsets, "task")
        .withColumn("start", F.col("start") + F.col("shift"))
        .drop("task", "shift")
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each stored document's `doc_id`, `start` offset in the global array, and token `ids`.

    If `packed` is set, `ids` is a binary value of little-endian unsigned 32-bit integers instead of an array.
    """
    shards = read_manifest(spark, folder).select("shard", "start")
    read = partial(_read_shards, qualify_path(spark, folder), packed)
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    # Set the partition count explicitly, or AQE would coalesce the small manifest into a single task.
    return shards.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "shard"
    ).mapInArrow(read, schema)


def _write_shards(
    load: Loader, uri: str, end_id: int | None, shard_tokens: int, batches: Batches
) -> Batches:
    """Write the shards for one sorted partition and yield manifest rows with `start` relative to the partition."""
    folder, start = TaskFolder(uri), 0
    for doc_ids, lengths, ids in _group_into_shards(
        _encode_documents(load, end_id, batches), shard_tokens
    ):
        first, last = int(doc_ids[0]), int(doc_ids[-1])
        shard_name = f"{first + (1 << 63):016x}-{last + (1 << 63):016x}"
        folder.write(f"{shard_name}.ids", ids.tobytes())
        folder.write(
            f"{shard_name}.index",
            ShardIndex.of(ids.itemsize, doc_ids, lengths).to_bytes(),
        )
        stats = {"n_documents": len(doc_ids), "n_tokens": len(ids), "start": start}
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard_name, "first_doc_id": first, "last_doc_id": last, **stats}]
        )
        start += len(ids)


def _encode_documents(
    load: Loader, end_id: int | None, batches: Batches
) -> Iterator[tuple[np.ndarray, ...]]:
    tokenizer = load()
    encode = MemoizedArrayFunction(tokenizer.encode)
    id_dtype = (
        "<u2" if max(tokenizer.vocabulary_size - 1, end_id or 0) < 1 << 16 else "<u4"
    )
    for batch, texts in iter_text_chunks(batches):
        pre_tokens, pre_token_bounds = tokenizer.pre_tokens(texts)
        id_bounds, ids = flatten_lists(encode(pre_tokens))
        lengths = np.diff(id_bounds[pre_token_bounds])
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            lengths = lengths + 1
        yield batch["doc_id"].to_numpy().copy(), lengths, ids.astype(id_dtype)


def _group_into_shards(
    chunks: Iterator[tuple[np.ndarray, ...]], shard_tokens: int
) -> Iterator[list[np.ndarray]]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(ids) for _, _, ids in buffer) >= shard_tokens:
            yield [np.concatenate(parts) for parts in zip(*buffer)]
            buffer = []
    if buffer:
        yield [np.concatenate(parts) for parts in zip(*buffer)]


def _read_shards(uri: str, packed: bool, batches: Batches) -> Batches:
    folder = TaskFolder(uri)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        index_bytes, id_bytes = (
            folder.read(f"{shard['shard']}.{extension}")
            for extension in ("index", "ids")
        )
        if index_bytes is None or id_bytes is None:
            raise FileNotFoundError(f"shard {shard['shard']} is missing from {uri}")
        index = ShardIndex.from_bytes(index_bytes)
        offsets = index.offsets(np.arange(index.boundaries.count))
        if offsets[-1] * index.id_width != len(id_bytes):
            raise ValueError(
                f"shard {shard['shard']} does not have the size that its index gives"
            )
        ids = np.frombuffer(id_bytes, f"<u{index.id_width}")
        for doc_slice in chunk_slices(offsets, CHUNK_BYTES):
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            chunk_ids = ids[bounds[0] : bounds[-1]].astype(np.int32)
            id_lists = (packed_lists if packed else list_array)(
                bounds - bounds[0], chunk_ids
            )
            doc_ids = index.doc_ids(np.arange(doc_slice.start, doc_slice.stop))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": shard["start"] + bounds[:-1],
                    "ids": id_lists,
                }
            )
