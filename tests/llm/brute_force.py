"""Brute-force reference implementations of the corpus operators, using a dict of document id to text."""

import re
from collections import defaultdict

from xxhash import xxh64_intdigest


def words(text: str | None, pattern: bytes = rb"[^\x20\x09-\x0D]+") -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def shingles(sequence: list, length: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + length])
        for start in range(max(len(sequence) - length + 1, bool(sequence)))
    ]


def jaccard(left: str, right: str, length: int = 5) -> float:
    left_shingles, right_shingles = (
        set(shingles(words(text), length)) for text in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def simhash(text: str | None, length: int = 3) -> int:
    hashes = [
        xxh64_intdigest(b" ".join(shingle), 42)
        for shingle in shingles(words(text), length)
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    component_ids = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in component_ids else [root_id]
        while frontier:
            component_ids |= dict.fromkeys(frontier, root_id)
            frontier_hashes = {fingerprints[doc_id] for doc_id in frontier}
            unvisited = (
                (doc_id, value)
                for doc_id, value in fingerprints.items()
                if doc_id not in component_ids
            )
            frontier = [
                doc_id
                for doc_id, value in unvisited
                if any(
                    (value ^ other).bit_count() <= max_distance
                    for other in frontier_hashes
                )
            ]
    return component_ids


def repeated_spans(
    texts: dict[int, str | None], window_bytes: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        windows, mask = [
            content[offset : offset + window_bytes]
            for offset in range(len(content) - window_bytes + 1)
        ], bytearray(len(content))
        for offset, window in enumerate(windows):
            if window in seen:
                mask[offset : offset + window_bytes] = b"x" * window_bytes
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", mask)]
        seen.update(windows)
    return spans


def without(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    content = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del content[start:end]
    return bytes(content)


def contamination(
    texts: dict[int, str | None], items: list[tuple], length: int
) -> dict[int, tuple[int, int, list]]:
    """Return each document's word count, contaminated word count and matching benchmark item ids."""
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ngram_index = defaultdict(set)
    result = {}
    for item_id, text in items:
        for item_ngram in shingles(words(text, pattern), length):
            ngram_index[item_ngram].add(item_id)
    for doc_id, text in texts.items():
        doc_words = words(text, pattern)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(doc_words) - size + 1):
                if (ngram := tuple(doc_words[start : start + size])) in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_index[ngram]
        result[doc_id] = (
            len(doc_words),
            len(matched_positions),
            sorted(matched_item_ids - {None}),
        )
    return result
