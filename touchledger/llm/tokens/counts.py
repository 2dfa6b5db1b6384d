"""Count tokens per document without materializing token ids.

The tokenizer model runs once per distinct pre-token in the corpus. A document's token count is the sum, over
its pre-tokens, of their frequency in the document times their number of pieces.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.arrays import segment_ids
from touchledger.llm.corpus import (
    Batches,
    prepare_corpus_texts,
    materialize,
    iter_text_chunks,
)
from touchledger.llm.tokens.loading import Loader, make_tokenizer_loader
from touchledger.operators.joins import skew_join

COMMON_PRE_TOKENS = 1 << 19
MAX_COMMON_BYTES = 32


def count_tokens(
    documents: DataFrame, tokenizer_path: str, broadcast_limit: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each document, using the tokenizer at `tokenizer_path`.

    BOS and EOS tokens are not counted, and an added token inside a text counts as one. The corpus rules apply
    (see `llm.corpus`): null or empty text has 0 tokens, duplicate rows count once, rows without an id and
    extra columns are ignored, and empty input returns no rows. Texts are never truncated.

    Up to `broadcast_limit` of the most frequent pre-tokens are broadcast. This resolves most rows map-side
    and removes the hot keys from the shuffle join that handles the rest.
    """
    load = make_tokenizer_loader(tokenizer_path)
    texts = prepare_corpus_texts(documents, valid=True)
    vocabulary = materialize(
        texts.select("text")
        .mapInArrow(
            partial(_count_pre_tokens_by_chunk, load),
            "pre_token binary, frequency long",
        )
        .groupBy("pre_token")
        .agg(F.sum("frequency").alias("frequency"))
        .mapInArrow(
            partial(_with_piece_counts, load),
            "pre_token binary, frequency long, pieces int",
        )
    )
    frequencies = texts.mapInArrow(
        partial(_count_pre_tokens_by_document, load),
        "doc_id long, pre_token binary, times long",
    )
    # Aggregate each document's broadcast pre-tokens into one row with a null `pre_token`, whose `times` counts pieces.
    partial_counts = materialize(
        frequencies.join(
            F.broadcast(_select_top_pre_tokens(vocabulary, broadcast_limit)),
            "pre_token",
            "left",
        )
        .groupBy(
            "doc_id",
            F.when(F.col("pieces").isNull(), F.col("pre_token")).alias("pre_token"),
        )
        .agg(F.sum(F.col("times") * F.coalesce("pieces", F.lit(1))).alias("times"))
    )
    rare_counts = skew_join(
        partial_counts.filter("pre_token is not null"),
        vocabulary.select("pre_token", "pieces"),
        "pre_token",
    )
    return (
        texts.select(
            "doc_id", F.length("text").alias("n_bytes"), F.lit(0).alias("n_tokens")
        )
        .union(
            partial_counts.filter("pre_token is null").select(
                "doc_id", F.lit(0), "times"
            )
        )
        .union(rare_counts.select("doc_id", F.lit(0), F.col("times") * F.col("pieces")))
        .groupBy("doc_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
    )


def _select_top_pre_tokens(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` of the most frequent short pre-tokens. A histogram of at most 256 rows avoids a sort."""
    candidates = vocabulary.filter(F.length("pre_token") <= MAX_COMMON_BYTES)
    frequency_bucket = F.floor(4 * F.log2("frequency"))
    histogram = sorted(
        map(tuple, candidates.groupBy(frequency_bucket).count().collect()), reverse=True
    )
    running_totals = accumulate(count for _, count in histogram)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    return candidates.filter(frequency_bucket.isin(top_buckets)).select(
        "pre_token", "pieces"
    )


def _count_pre_tokens_by_chunk(load: Loader, batches: Batches) -> Batches:
    tokenizer = load()
    for _, texts in iter_text_chunks(batches):
        yield pa.record_batch(
            tokenizer.pre_tokens(texts)[0].value_counts().flatten(),
            ["pre_token", "frequency"],
        )


def _with_piece_counts(load: Loader, batches: Batches) -> Batches:
    tokenizer = load()
    for batch in batches:
        yield batch.append_column(
            "pieces", pc.list_value_length(tokenizer.encode(batch["pre_token"]))
        )


def _count_pre_tokens_by_document(load: Loader, batches: Batches) -> Batches:
    tokenizer = load()
    for batch, texts in iter_text_chunks(batches):
        pre_tokens, bounds = tokenizer.pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        packed_keys, counts = np.unique(
            segment_ids(bounds) << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        columns = [
            batch["doc_id"].take(packed_keys >> 32),
            encoded.dictionary.take(packed_keys & 0xFFFFFFFF),
            counts,
        ]
        yield pa.record_batch(columns, ["doc_id", "pre_token", "times"])
