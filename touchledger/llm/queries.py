"""Predefined corpus jobs. Each applies one operator to a directory's `documents` table and returns per-document results.

Tokenizer files are loaded from the directory given by the TOKENIZER_DIR variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm.corpus import prepare_corpus_texts, only
from touchledger.llm.dedup.exact import group_exact_duplicates
from touchledger.llm.dedup.passages import remove_similar_passages
from touchledger.llm.dedup.repeats import remove_repeats
from touchledger.llm.dedup.simhash import group_near_duplicates
from touchledger.llm.safety.decontamination import find_contamination
from touchledger.llm.safety.surrogates import replace_personal_data
from touchledger.llm.safety.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from touchledger.llm.spans import total_span_length
from touchledger.llm.tokens.counts import count_tokens
from touchledger.llm.tokens.files import read_token_files, write_token_files
from touchledger.llm.tokens.loading import resolve_tokenizer_path
from touchledger.llm.tokens.pieces import encode_pieces
from touchledger.storage.folders import generate_folder_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
EOS_TOKEN_ID = 2
# Anyone can recompute surrogates generated with the trial key. Production runs must set their own key in this config.
SECRET_KEY_CONF = "spark.touchledger.surrogates.secret"
TRIAL_KEY = "trial"

EXACT_DUPLICATES_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (SELECT 'document' AS side, doc_id AS id, text FROM documents
               UNION ALL SELECT 'item', item_id, text FROM benchmark),
split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
lengths AS (SELECT DISTINCT least(len(words), 10) AS n FROM split WHERE side = 'item' AND len(words) > 0),
runs AS (
    SELECT side, id, n, unnest(range(1, len(words) - n + 2)) AS first,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM split JOIN lengths ON side = 'document' OR n = least(len(words), 10)),
hits AS (
    SELECT own.id, item.id::VARCHAR AS item_id, unnest(range(own.first, own.first + own.n)) AS place
    FROM runs AS own JOIN runs AS item ON own.run = item.run AND own.side = 'document' AND item.side = 'item'),
totals AS (SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE side = 'document'
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag those over the 512-token context limit."""
    counts = count_tokens(
        table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of text in an earlier document."""
    cleaned = remove_similar_passages(table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", *_removal_metrics(), "source_ids", "spans", "text"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    return round_trip_tokenize(table(spark, data_dir, "documents")).drop("ids")


def round_trip_tokenize(documents: DataFrame) -> DataFrame:
    """Return each row's SentencePiece `ids`, with digests of the ids and of the decoded text."""
    return encode_pieces(
        documents, resolve_tokenizer_path(PIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        _array_size("ids", "n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum."""
    output_dir = generate_folder_path(spark, "tokens")
    write_token_files(
        table(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        EOS_TOKEN_ID,
    )
    stored_tokens = read_token_files(spark, output_dir, packed=True)
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return stored_tokens.select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its component at a maximum Hamming distance of 2."""
    groups = group_near_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data (PII) and secrets in each document with surrogate values."""
    return replace_personal_data(
        table(spark, data_dir, "documents"), spark.conf.get(SECRET_KEY_CONF, TRIAL_KEY)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte window that also occurs in an earlier document and return per-document removal metrics."""
    cleaned = remove_repeats(table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        *_removal_metrics(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with the benchmark: matched word count and matched items."""
    contamination = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids", "n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    documents = table(spark, data_dir, "documents")
    digests = prepare_corpus_texts(documents).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256")
    )
    return (
        group_exact_duplicates(documents)
        .withColumn("kept", F.col("doc_id") == F.col("keep_id"))
        .join(digests, "doc_id")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the one-third holdout set."""
    documents = table(spark, data_dir, "documents")
    scores = score_toxicity(
        documents, fit_toxicity_model(documents, table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out one third of the labels for evaluation."""
    return train_toxicity(
        documents, only(labels, "doc_id", "toxic").filter(~_is_holdout())
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _removal_metrics() -> tuple[Column, Column]:
    return total_span_length("spans").alias("n_removed"), _array_size(
        "spans", "n_spans"
    )


def _array_size(array_col: str, name: str) -> Column:
    return F.size(array_col).cast("long").alias(name)
