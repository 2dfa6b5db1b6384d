"""Input conventions and shared Spark utilities for the corpus operators.

A documents table has an integer `doc_id` and a string `text`. The *corpus rules* apply to every operator that
identifies documents by ID:

- Null text is treated as an empty string.
- Rows with a null ID produce no result, since the result could not reference them.
- Rows with the same ID are deduplicated. If their texts differ, the last in byte order is kept.
- Other columns are never read, regardless of their names and values.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import CHUNK_BYTES, Texts, run_bounds
from touchledger.operators.joins import skew_join
from touchledger.storage.folders import generate_folder_path

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def only(df: DataFrame, *column_names: str) -> DataFrame:
    """Select the first exact match for each column name, even if other columns make the name ambiguous."""
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    return positional_df.select(
        *(F.col(f"_{df.columns.index(name)}").alias(name) for name in column_names)
    )


def to_utf8(text: Column | str) -> Column:
    """Cast text to binary, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def to_valid_utf8(text: Column | str) -> Column:
    """Like `to_utf8`, but replace invalid UTF-8 sequences with U+FFFD, since tokenizers require valid input."""
    return F.make_valid_utf8(to_utf8(text).cast("string")).cast("binary")


def prepare_corpus_texts(documents_df: DataFrame, valid: bool = False) -> DataFrame:
    """Apply the corpus rules and return one row per document, with `doc_id` and binary `text`."""
    with_id_df = only(documents_df, "doc_id", "text").filter(
        F.col("doc_id").isNotNull()
    )
    text = to_valid_utf8("text") if valid else to_utf8("text")
    return deduplicate_by_id(with_id_df).select(
        F.col("doc_id").cast("long"), text.alias("text")
    )


def deduplicate_by_id(documents_df: DataFrame) -> DataFrame:
    """Keep the row with the last text in byte order for each ID. All rows with a null ID are kept.

    If there are no duplicate IDs, this scans only the ID column and shuffles no text.
    """
    duplicate_ids_df = (
        documents_df.groupBy("doc_id")
        .count()
        .filter("doc_id is not null and count > 1")
        .select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return documents_df
    duplicates_df = skew_join(documents_df, duplicate_ids_df, "doc_id", "left_semi")
    deduplicated_df = (
        duplicates_df.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), to_utf8("text")).alias("row"))
        .select("row.*")
    )
    return (
        skew_join(documents_df, duplicate_ids_df, "doc_id", "left_anti")
        .unionByName(deduplicated_df)
        .select(*_quote_column_names(documents_df))
    )


def exclude_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return one full row per document whose ID is not in `excluded_df`. Rows with a null ID are kept."""
    filtered_df = deduplicate_by_id(documents_df).join(
        excluded_df.select("doc_id"), "doc_id", "left_anti"
    )
    return filtered_df.select(*_quote_column_names(documents_df))


def split_texts(texts_df: DataFrame, chunk_bytes: int, overlap: int = 0) -> DataFrame:
    """Split `prepare_corpus_texts` output every `chunk_bytes` bytes into (`doc_id`, `offset`, `text`) rows.

    Each chunk includes `overlap` bytes of the next. An empty text produces one empty chunk.
    """
    offset = F.explode(
        F.sequence(
            F.lit(0),
            F.greatest(F.length("text") - overlap - 1, F.lit(0)),
            F.lit(chunk_bytes),
        )
    )
    chunk = F.substring("text", F.col("offset") + 1, chunk_bytes + overlap)
    return texts_df.withColumn("offset", offset).select(
        "doc_id", "offset", chunk.alias("text")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in shared storage and read it back, so it is computed once and survives executor loss.

    Spark can clean up the upstream shuffle files immediately, so a job's disk usage is that of its largest
    step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = generate_folder_path(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield a task's rows in chunks of about `chunk_bytes` bytes, each with a view of its `text` column."""
    for batch in batches:
        for row_slice, texts in Texts.of(batch["text"]).chunks(chunk_bytes):
            yield batch[row_slice], texts


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[dict[str, np.ndarray]]:
    """Yield a task's rows as chunks of NumPy columns without splitting a group. Input must be sorted by `keys`."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if last_group_start := int(
            run_bounds(*(batch[key].to_numpy() for key in keys))[-2]
        ):
            yield _to_numpy_columns([*pending_batches, batch[:last_group_start]])
            pending_batches = []
        pending_batches.append(batch[last_group_start:])
    if pending_batches:
        yield _to_numpy_columns(pending_batches)


def _to_numpy_columns(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return {name: table[name].to_numpy() for name in table.column_names}


def _quote_column_names(df: DataFrame) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]
