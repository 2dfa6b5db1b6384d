"""Merge half-open spans [`start`, `end`) and remove them from documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm.corpus import Batches, iter_text_chunks

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted `spans` array per `doc_id`."""
    window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_id = F.count_if(F.col("start") > F.col("reach")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.select("doc_id", "start", "end", prev_max_end.alias("reach"))
        .withColumn("run", group_id)
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end")))
            .cast(SPANS_TYPE)
            .alias("spans")
        )
    )


def coalesce_spans(spans_col: str) -> Column:
    return F.coalesce(spans_col, F.array().cast(SPANS_TYPE))


def total_span_length(spans_col: str) -> Column:
    """Return the total length of the merged spans, or 0 for null."""
    return F.aggregate(
        coalesce_spans(spans_col),
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove merged byte `spans` from the output of `prepare_corpus_texts`.

    Each output document has `n_bytes` (the original length), `spans` (empty if it has none), the remaining bytes
    in `kept`, and any other columns of `spans`.
    """
    joined = texts.join(spans, "doc_id", "left")
    joined = joined.withColumns(
        {"spans": coalesce_spans("spans"), "n_bytes": F.length("text").cast("long")}
    )
    return joined.mapInArrow(_remove_spans_in_batches, joined.schema).withColumnRenamed(
        "text", "kept"
    )


def _remove_spans_in_batches(batches: Batches) -> Batches:
    for rows, _ in iter_text_chunks(batches):
        cleaned_texts = []
        for text, spans in zip(rows["text"].to_pylist(), rows["spans"].to_pylist()):
            offsets = [
                0,
                *(offset for span in spans for offset in (span["start"], span["end"])),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        yield rows.set_column(
            rows.schema.get_field_index("text"),
            "text",
            pa.array(cleaned_texts, pa.binary()),
        )
