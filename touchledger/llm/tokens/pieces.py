"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from touchledger.llm.arrays import (
    MemoizedArrayFunction,
    lengths_to_bounds,
    flatten_lists,
    list_array,
    packed_lists,
)
from touchledger.llm.corpus import Batches, only, iter_text_chunks, to_valid_utf8
from touchledger.llm.tokens.piece_model import PieceModel


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    begin: bool = True,
    end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each row with the SentencePiece model at `model_path`, returning `doc_id`, `ids`, `starts` and `ends`.

    The ids match SentencePiece's output without sampling. Piece `i` spans bytes `starts[i]` to `ends[i]` of the
    text before normalisation. If one character produces several pieces, the last gets its span and the others
    get empty spans. The BOS and EOS ids, if the model defines them, have empty spans at the text's start and end.

    `round_trip` adds `packed_ids` (little-endian unsigned 32-bit integers) and the `decoded` text. This uses
    one Python worker per task, whereas a separate `decode_pieces` call would need a second.

    Rows are encoded independently with no shuffle, so duplicate rows and rows without an id are kept. Null text
    is treated as empty and produces only the BOS and EOS ids. Texts are never truncated.
    Extra columns are ignored, and empty input returns no rows.
    """
    texts = only(documents, "doc_id", "text").select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    schema += ", packed_ids binary, decoded string" if round_trip else ""
    return texts.mapInArrow(
        partial(_encode_batches, Path(model_path).read_bytes(), begin, end, round_trip),
        schema,
    )


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids with SentencePiece. A null or empty array decodes to an empty string."""
    content = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=content)
        return (_decode_ids(processor, *flatten_lists(batch)) for batch in batches)

    return decode(ids)


def _decode_ids(
    processor: SentencePieceProcessor, bounds: np.ndarray, ids: np.ndarray
) -> pa.Array:
    texts = [
        processor.decode(ids[start:end]) if start < end else ""
        for start, end in pairwise(bounds)
    ]
    return pa.array(texts, pa.string())


def _encode_batches(
    content: bytes, begin: bool, end: bool, round_trip: bool, batches: Batches
) -> Batches:
    model = PieceModel(content)
    processor = SentencePieceProcessor(model_proto=content)
    encode = MemoizedArrayFunction(model.encode)
    for batch, texts in iter_text_chunks(batches):
        normalised = model.normalise(texts)
        words, word_bounds = model.words(normalised.texts)
        id_bounds, ids = flatten_lists(encode(words))
        bounds = id_bounds[word_bounds]

        starts = normalised.origins[
            lengths_to_bounds(model.piece_lengths(words, id_bounds, ids))[:-1]
        ]
        ends = np.roll(starts, -1)
        non_empty = np.diff(bounds) > 0
        ends[bounds[1:][non_empty] - 1] = normalised.ends[non_empty]
        columns = [ids, starts, ends]
        if begin and model.begin_id >= 0:
            columns = [
                np.insert(column, bounds[:-1], value)
                for column, value in zip(columns, (model.begin_id, 0, 0))
            ]
            bounds = bounds + np.arange(len(bounds))
        if end and model.end_id >= 0:
            lengths = np.diff(texts.bounds)
            columns = [
                np.insert(column, bounds[1:], value)
                for column, value in zip(columns, (model.end_id, lengths, lengths))
            ]
            bounds = bounds + np.arange(len(bounds))
        result = {
            name: list_array(bounds, column)
            for name, column in zip(("ids", "starts", "ends"), columns)
        }
        if round_trip:
            result |= {
                "packed_ids": packed_lists(bounds, columns[0]),
                "decoded": _decode_ids(processor, bounds, columns[0]),
            }
        yield pa.record_batch({"doc_id": batch["doc_id"], **result})
