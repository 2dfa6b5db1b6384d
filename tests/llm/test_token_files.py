import io
import random
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    index_by_id,
    documents,
    make_edge_case_corpus,
    random_prose,
    make_dirty_documents,
)
from touchledger.llm.queries import BYTE_TOKENIZER
from touchledger.llm.tokens.elias_fano import EliasFano
from touchledger.llm.tokens.files import read_token_files, write_token_files
from touchledger.llm.tokens.loading import resolve_tokenizer_path

SEQUENCES = {
    "one": [0],
    "equal": [5] * 300,
    "dense": list(range(1000)),
    "far apart": [0, 1, 2, 2**63, 2**64 - 1],
    "one huge gap": [*range(500), *range(10**12, 10**12 + 500)],
    "random": list(accumulate(random.Random(0).choices(range(3000), k=5000))),
}


@pytest.mark.parametrize("values", SEQUENCES.values(), ids=SEQUENCES)
def test_elias_fano_supports_random_access_after_round_trip(values):
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, dtype=np.uint64)).to_bytes())
    )
    indices = np.random.default_rng(0).permutation(len(values))
    assert encoded.take(indices).tolist() == [values[index] for index in indices]
    with pytest.raises(IndexError):
        encoded.take(np.array([len(values)]))


def test_elias_fano_bits_per_value_are_below_log2_mean_gap_plus_three():
    values = SEQUENCES["random"]
    bits_per_value = (
        8 * len(EliasFano.encode(np.array(values)).to_bytes()) / len(values)
    )
    assert bits_per_value < np.log2(values[-1] / len(values)) + 3


def test_elias_fano_rejects_decreasing_values():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))


def test_shards_form_one_token_array_ordered_by_doc_id(
    spark, many_partitions, tmp_path
):
    rng = random.Random(2)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    texts = make_edge_case_corpus(
        *(random_prose(rng, rng.randrange(80)) for _ in range(300)), long_words=150_000
    )
    manifest_df = write_token_files(
        make_dirty_documents(spark, texts),
        str(tmp_path),
        tokenizer_path,
        end_id=2,
        shard_tokens=1000,
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    ids_per_doc = [
        [
            *reference_tokenizer.encode(
                texts[doc_id] or "", add_special_tokens=False
            ).ids,
            2,
        ]
        for doc_id in sorted(texts)
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = {
        doc_id: {"start": start, "ids": token_ids}
        for doc_id, start, token_ids in zip(sorted(texts), starts, ids_per_doc)
    }
    assert index_by_id(read_token_files(spark, str(tmp_path))) == expected
    stored_ids = np.concatenate(
        [np.fromfile(file, "<u2") for file in sorted(tmp_path.glob("*.ids"))]
    )
    assert (
        stored_ids.tolist()
        == [token_id for token_ids in ids_per_doc for token_id in token_ids]
        and manifest_df.count() > 7
    )


def test_large_token_ids_use_four_bytes_and_existing_output_is_rejected(
    spark, tmp_path
):
    args = (
        documents(spark, {1: "a", 2: None}),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        70_000,
    )
    write_token_files(*args)
    stored_rows = index_by_id(read_token_files(spark, str(tmp_path)))
    assert stored_rows == {
        1: {"start": 0, "ids": [64, 70_000]},
        2: {"start": 2, "ids": [70_000]},
    }
    assert index_by_id(read_token_files(spark, str(tmp_path), packed=True))[2][
        "ids"
    ] == (70_000).to_bytes(4, "little")
    with pytest.raises(FileExistsError):
        write_token_files(*args)
