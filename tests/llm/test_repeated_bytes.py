import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    index_by_id,
    documents,
    make_edge_case_corpus,
    spans_to_tuples,
    random_prose,
    make_dirty_documents,
)
from touchledger.llm.arrays import Texts
from touchledger.llm.dedup.collection_bwt import build_bwt, iter_suffix_ranks
from touchledger.llm.dedup.fragments import Fragments, FragmentShape
from touchledger.llm.dedup.repeats import PartitionOptions, remove_repeats


def assert_matches_brute_force(result, texts: dict, window: int) -> None:
    spans = brute_force.repeated_spans(texts, window)
    actual = {
        doc_id: (row["n_bytes"], spans_to_tuples(row["spans"]), row["kept"])
        for doc_id, row in index_by_id(result).items()
    }
    assert any(spans.values()) and actual == {
        doc_id: (
            len((text or "").encode()),
            spans[doc_id],
            brute_force.without(text, spans[doc_id]),
        )
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_bwt_matches_naive_suffix_sort(tmp_path, block):
    rng = random.Random(block)
    strings = [bytes(rng.choices(b"\0ab\xff", k=rng.randrange(10))) for _ in range(40)]
    lengths = np.array(list(map(len, strings)))
    matrix = np.array(
        [list(string.rjust(9, b"?")) for string in strings], dtype=np.uint8
    )
    entries = build_bwt(matrix, lengths, f"file:{tmp_path}", block)

    suffixes = sorted(
        (string[offset:], string_id, offset)
        for string_id, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    assert entries["symbol"].tolist() == [
        strings[string_id][offset - 1] + 1 if offset else 0
        for _, string_id, offset in suffixes
    ]
    assert entries["lcp"].tolist() == [
        0,
        *(len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])),
    ]
    for length, string_ids, ranks in iter_suffix_ranks(entries, lengths):
        assert [suffixes[rank][:2] for rank in ranks] == [
            (strings[string_id][-length:], string_id) for string_id in string_ids
        ]
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("window", [1, 2, 9, 50, 51, 160])
def test_fragments_cover_each_window_once_and_equal_windows_share_anchor(window):
    rng = random.Random(window)
    shared = random_prose(rng, 60).encode()
    texts = [
        b"",
        shared,
        b"ab",
        rng.randbytes(65_200) + shared + b"z" * 300,
        shared[3:],
        b"",
    ]
    fragments = Fragments.cut(
        FragmentShape(window),
        Texts.of(pa.array(texts)),
        np.arange(6),
        np.zeros(6, dtype=int),
    )
    windows = fragments.single_windows()
    anchor_by_content = {}
    positions = list(zip(windows.doc_ids.tolist(), windows.ends.tolist()))
    assert sorted(positions) == [
        (i, end) for i, text in enumerate(texts) for end in range(window, len(text) + 1)
    ]
    for (doc_id, end), byte_row, anchor in zip(
        positions, windows.cells, windows.anchor_hashes().tolist()
    ):
        content = texts[doc_id][end - window : end]
        assert (
            byte_row[-window:].tobytes() == content
            and anchor_by_content.setdefault(content, anchor) == anchor
        )


def test_repeats_below_at_and_above_50_byte_threshold(spark):
    rng = random.Random(6)
    source = "".join(rng.choices("abcdefghij", k=400))
    copies = [
        f"<{source[:49]}>",
        f"<{source[100:150]}>",
        f"{source[200:260]}|{source[300:]}",
        source[:70] * 2,
    ]
    multibyte_texts = ["é" * 30 + "a", "ê" + "é" * 25 + "è"]
    texts = make_edge_case_corpus(
        source,
        *copies,
        source,
        *multibyte_texts,
        "x" * 77,
        random_prose(random.Random(0), 500),
    )
    assert_matches_brute_force(
        remove_repeats(make_dirty_documents(spark, texts)), texts, 50
    )


@pytest.mark.parametrize("window", [12, 50])
def test_result_is_independent_of_partitioning(spark, window):
    """Use tiny chunks, multiple partitioning rounds, and anchor skew from a line shared by a third of the texts."""
    rng = random.Random(window)
    lines = [random_prose(rng, rng.randrange(3, 14)) for _ in range(150)]
    texts = {
        doc_id: " ".join(
            rng.sample([*rng.sample(lines, 5), lines[0] * (doc_id % 3 == 0)], 6)
        )
        for doc_id in range(90)
    }
    options = PartitionOptions(
        12_000 // window,
        transform_fragments=16,
        piece_bytes=200,
        fan_out=3,
        passes=1,
        sample_one_in=2,
    )
    assert_matches_brute_force(
        remove_repeats(documents(spark, texts), window, options), texts, window
    )


def test_periodic_texts_with_short_prefix_in_earlier_document(spark):
    rng = random.Random(14)
    periods = [
        "".join(rng.choices("abcdefgh", k=size))
        for size in (1, 2, 7, 23, 49, 50, 51, 60, 130)
    ]
    texts = {i: (period * 200)[:50] for i, period in enumerate(periods)}
    for i, period in enumerate(periods):
        texts[100 + i] = f"<{period * (300_000 // len(period))}|{period * 70}>"
        texts[200 + i] = period * 90
    assert_matches_brute_force(remove_repeats(documents(spark, texts)), texts, 50)


def test_long_single_byte_run_collapses_to_one_fragment():
    fragments = Fragments.cut(
        FragmentShape(50),
        Texts.of(pa.array([b"a" * 10_000])),
        np.array([1]),
        np.array([0]),
    )
    collapsed, spans = fragments.collapse()
    assert (
        collapsed.ends.tolist(),
        (collapsed.lengths + collapsed.leads).tolist(),
        spans.size,
    ) == ([10_000], [10_000], 0)
