"""Compare token counts and SentencePiece encoding with the reference tokenizer libraries."""

import io
import random
from itertools import pairwise
from struct import pack

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, SentencePieceNormalizer
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_characters,
    make_edge_case_corpus,
    make_dirty_documents,
)
from tests.support import make_dataframe, records, to_sorted_tuples
from touchledger.llm.arrays import MemoizedArrayFunction, Texts, flatten_lists
from touchledger.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from touchledger.llm.tokens.counts import count_tokens
from touchledger.llm.tokens.loading import make_tokenizer_loader, resolve_tokenizer_path
from touchledger.llm.tokens.pieces import decode_pieces, encode_pieces

RANDOM_TEXTS = [
    random_characters(random.Random(seed), seed % 25) for seed in range(3000)
]


def encode_with_library(name: str, texts: list[str | None]) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode(
            texts
        )
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module", params=["as shipped", "nmt_nfkc_cf", "nfkc"])
def model(request, tmp_path_factory) -> str:
    """Return a model path. The bundled model does no normalisation, so also test it with two precompiled character maps."""
    if request.param == "as shipped":
        return resolve_tokenizer_path(PIECE_MODEL)
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": "nmt" in request.param,
    }
    normaliser_spec = SentencePieceNormalizer(
        rule_name=request.param, **options
    ).serialized_normalizer_spec()
    size, buffer = len(normaliser_spec), io.BytesIO()
    with open(resolve_tokenizer_path(PIECE_MODEL), "rb") as model_file:
        buffer.write(
            model_file.read()
            + bytes([0x1A, size & 127 | 128, size >> 7 & 127 | 128, size >> 14])
            + normaliser_spec
        )
    # Add a user-defined piece that the character map would otherwise normalise.
    buffer.write(b"\x0a\x0a\x0a\x06" + "ﬁＡ".encode() + b"\x18\x04")
    path = tmp_path_factory.mktemp("model") / "normalising.model"
    path.write_bytes(buffer.getvalue())
    return str(path)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json", PIECE_MODEL])
def test_pre_token_encoding_matches_full_text_encoding(name):
    texts = [*EDGE_CASE_TEXTS[1:], *RANDOM_TEXTS]
    tokenizer = make_tokenizer_loader(resolve_tokenizer_path(name))()
    encode = MemoizedArrayFunction(tokenizer.encode, capacity=2000)
    actual = []
    for _, chunk in Texts.of(pa.array(texts)).chunks(500):
        pre_tokens, pre_token_offsets = tokenizer.pre_tokens(chunk)
        token_offsets, token_ids = flatten_lists(encode(pre_tokens))
        actual += [
            token_ids[start:end].tolist()
            for start, end in pairwise(token_offsets[pre_token_offsets])
        ]
    assert actual == encode_with_library(name, texts)


@pytest.mark.parametrize(("name", "common"), [(BYTE_TOKENIZER, 300), (PIECE_MODEL, 0)])
def test_token_counts_are_independent_of_broadcast_size(spark, name, common):
    texts = make_edge_case_corpus(*RANDOM_TEXTS[:200], long_words=150_000)
    expected = {
        doc_id: {"n_bytes": len((text or "").encode()), "n_tokens": len(token_ids)}
        for (doc_id, text), token_ids in zip(
            texts.items(), encode_with_library(name, list(texts.values()))
        )
    }
    assert (
        index_by_id(
            count_tokens(
                make_dirty_documents(spark, texts), resolve_tokenizer_path(name), common
            )
        )
        == expected
    )


def test_ids_spans_and_decoded_texts_match_sentencepiece(spark, model):
    texts = make_edge_case_corpus("ｶﾞｷﾞ ㍿ Å A\u030a ¨x  ﬁＡ ", *RANDOM_TEXTS)
    reference_tokenizer = SentencePieceProcessor(model_file=model)
    encoded_df = encode_pieces(documents(spark, texts), model, begin=False, end=False)
    for doc_id, row in index_by_id(
        encoded_df.withColumn("decoded", decode_pieces("ids", model))
    ).items():
        expected = reference_tokenizer.encode_as_offset_mapping(
            (texts[doc_id] or "").encode()
        )
        spans = list(zip(row["starts"], row["ends"]))
        assert (row["ids"], spans) == (expected["ids"], expected["offsets"]), texts[
            doc_id
        ]
        assert row["decoded"] == reference_tokenizer.decode([1, *expected["ids"]])


def test_each_row_is_encoded_independently_with_bos_and_eos(spark):
    documents_df = make_dirty_documents(spark, {1: "hé 🦉", 2: "b"})
    encoded_rows = records(
        encode_pieces(documents_df, resolve_tokenizer_path(PIECE_MODEL))
    )
    expected = {
        "starts": [0, 0, 1, 3, 4, 4, 4, 4, 8],
        "ends": [0, 1, 3, 4, 4, 4, 4, 8, 8],
    }
    expected["ids"] = [1, *encode_with_library(PIECE_MODEL, ["hé 🦉"])[0], 2]
    assert (
        len(encoded_rows) == documents_df.count()
        and encoded_rows.count({"doc_id": 1, **expected}) == 2
    )
    assert {
        "doc_id": None,
        "ids": [1, 2],
        "starts": [0, 0],
        "ends": [0, 0],
    } in encoded_rows


def test_null_and_empty_id_arrays_decode_to_empty_strings(spark):
    ids_df = make_dataframe(spark, "ids array<int>", [(None,), ([],), ([2],)])
    assert (
        to_sorted_tuples(
            ids_df.select(decode_pieces("ids", resolve_tokenizer_path(PIECE_MODEL)))
        )
        == [("",)] * 3
    )


def test_round_trip_packs_and_decodes_ids(spark):
    encoded_df = encode_pieces(
        documents(spark, {1: None, 2: "a"}),
        resolve_tokenizer_path(PIECE_MODEL),
        round_trip=True,
    )
    assert to_sorted_tuples(encoded_df, "decoded", "packed_ids") == [
        ("", pack("<2I", 1, 2)),
        ("a", pack("<3I", 1, 264, 2)),
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    encoded_df = encode_pieces(
        invalid_df, resolve_tokenizer_path(PIECE_MODEL), begin=False, end=False
    )
    assert to_sorted_tuples(encoded_df, "ids") == [
        tuple(encode_with_library(PIECE_MODEL, ["a\ufffdb"]))
    ]
