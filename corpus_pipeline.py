"""Corpus preprocessing pipeline: filter out toxic, duplicate and contaminated documents, then tokenize the rest.

Each stage takes the Spark session, the previous stage's output, and the directory containing the `labels` and
`benchmark` tables. All stages but the last are filters that preserve the input schema, including extra columns.
In these stages, null text is treated as empty, exact deduplication collapses duplicate rows into one, rows with
a null id are only filtered for toxicity, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from touchledger.llm import queries
from touchledger.llm.corpus import materialize
from touchledger.llm.dedup.exact import drop_exact_duplicates
from touchledger.llm.dedup.simhash import drop_near_duplicates
from touchledger.llm.safety.decontamination import drop_contaminated
from touchledger.llm.safety.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents scoring 0.7 or higher."""
    return drop_toxic(
        docs, queries.fit_toxicity_model(docs, queries.table(spark, sf_dir, "labels"))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 2), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return each document's token ids, along with digests of the ids and the decoded text."""
    return queries.round_trip_tokenize(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("decontamination", decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
