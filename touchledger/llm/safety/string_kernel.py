"""Gap-weighted subsequence kernel between words (Lodhi et al., "Text classification using string
kernels", JMLR 2002).

Word similarity is based on shared three-character subsequences, which need not be contiguous. Each skipped
character multiplies an occurrence's weight by `DECAY`, and occurrences that skip more than `MAX_SKIPPED`
characters are pruned. An inserted character therefore only weakens a match that an n-gram would miss entirely.
The start and end of a word count as characters.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

from touchledger.llm.arrays import (
    lengths_to_bounds,
    mix64,
    segment_ids,
    ranges,
    run_bounds,
    chunk_slices,
)

DECAY = 0.5
MAX_SKIPPED = 2
# Exponent applied to the cosine similarity. The result is still a valid kernel and downweights chance matches.
DEGREE = 3

_SUBSEQUENCE_STEPS = [
    steps
    for steps in product(range(1, MAX_SKIPPED + 2), repeat=2)
    if sum(steps) - 2 <= MAX_SKIPPED
]
# Bit widths of the fields packed into a sort key: word index, subsequence hash and skip count.
_WORD_BITS, _FEATURE_BITS, _SKIP_BITS = 14, 46, 4
_CHARS_PER_BLOCK = 1 << _WORD_BITS


class _SparseFeatures(NamedTuple):
    """L2-normalized sparse vectors in coordinate (COO) format, one per word."""

    words: np.ndarray
    features: np.ndarray
    weights: np.ndarray


class Landmarks:
    """Fixed reference words for kernel evaluation, with an inverted index on their subsequences."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        blocks = [
            block._replace(words=block.words + rows.start)
            for rows, block in _iter_feature_blocks(self.words)
        ]
        landmarks, features, weights = map(np.concatenate, zip(*blocks))
        order = np.argsort(features)
        self._landmarks = landmarks[order]
        self._weights = weights[order]
        self._bounds = run_bounds(features[order])
        self._features = features[order][self._bounds[:-1]]

    def kernel_blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix in row blocks, with one row per word and one column per landmark."""
        for rows, block in _iter_feature_blocks(words):
            positions = np.minimum(
                np.searchsorted(self._features, block.features), len(self._features) - 1
            )
            matched = np.flatnonzero(self._features[positions] == block.features)
            starts = self._bounds[positions[matched]]
            counts = self._bounds[positions[matched] + 1] - starts
            postings = ranges(starts, counts)
            flat_indices = (
                np.repeat(block.words[matched] * len(self.words), counts)
                + self._landmarks[postings]
            )
            products = (
                np.repeat(block.weights[matched], counts) * self._weights[postings]
            )
            cosines = np.bincount(
                flat_indices, products, (rows.stop - rows.start) * len(self.words)
            ).astype(np.float32)
            yield np.multiply.reduce([cosines] * DEGREE).reshape(-1, len(self.words))

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        return np.concatenate(
            [
                np.empty((0, len(self.words)), dtype=np.float32),
                *self.kernel_blocks(words),
            ]
        )

    def whitening(self) -> np.ndarray:
        """Return the Nyström projection from kernel rows to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(np.float64)
        )
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )


def _iter_feature_blocks(
    words: Sequence[str],
) -> Iterator[tuple[slice, _SparseFeatures]]:
    bounds = lengths_to_bounds(np.fromiter(map(len, words), np.int64, len(words)) + 2)
    for rows in chunk_slices(bounds, _CHARS_PER_BLOCK):
        padded = " " + "  ".join(words[rows]) + " "
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        yield rows, _features(
            code_points, segment_ids(bounds[rows.start : rows.stop + 1]).view(np.uint64)
        )


def _features(code_points: np.ndarray, word_ids: np.ndarray) -> _SparseFeatures:
    first, second, third = (
        mix64(code_points * 3 + position) >> 64 - _FEATURE_BITS << _SKIP_BITS
        for position in range(3)
    )
    first |= word_ids << 64 - _WORD_BITS
    keys = []
    for to_second, to_third in _SUBSEQUENCE_STEPS:
        span = to_second + to_third
        occurrences = (
            first[:-span] ^ second[to_second:-to_third] ^ third[span:] | span - 2
        )
        keys.append(occurrences[word_ids[:-span] == word_ids[span:]])
    keys = np.sort(np.concatenate(keys))
    starts = run_bounds(keys >> _SKIP_BITS)[:-1]
    decays = DECAY ** np.arange(1 << _SKIP_BITS)
    weights = np.add.reduceat(decays[(keys % (1 << _SKIP_BITS)).view(np.int64)], starts)
    words = (keys[starts] >> 64 - _WORD_BITS).view(np.int64)
    features = keys[starts] << _WORD_BITS >> _WORD_BITS + _SKIP_BITS
    return _SparseFeatures(
        words, features, weights / np.sqrt(np.bincount(words, weights * weights))[words]
    )
