"""NumPy views of the texts that a task holds, so that no Python code runs per byte."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work on about this much text at a time, or on one document if that is longer.
CHUNK_BYTES = 1 << 20

SPACE = ord(" ")
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NON_WHITESPACE_MASK = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these lengths begin, followed by where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the part that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which all `keys` stay the same."""
    edge = np.ones(len(keys[0]) + 1, dtype=bool)
    edge[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(edge)


def chunk_slices(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Group consecutive parts so that each group begins in a different stretch of `size` elements."""
    return (slice(*ends) for ends in pairwise(run_bounds(bounds[:-1] // size).tolist()))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes from there on as one little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data), dtype="<u8", buffer=padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of `data`."""
    blocks = (ends - starts + 7) >> 3
    bounds = lengths_to_bounds(blocks)
    places = np.repeat(starts - 8 * bounds[:-1], blocks) + np.arange(
        0, 8 * bounds[-1], 8
    )
    left = np.repeat(ends, blocks) - places
    content = sliding_uint64(data)[places] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
    totals = np.zeros(len(content) + 1, dtype=np.uint64)
    np.cumsum(mix64(content + left.view(np.uint64) * ODD_MULTIPLIER), out=totals[1:])
    return np.diff(totals[bounds])


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """For every position, a hash of the `length` hashes from there on. The last positions see fewer."""
    grams = hashes.copy()
    for step in range(1, length):
        grams *= ODD_MULTIPLIER
        grams[:-step] += hashes[step:]
    return grams


def list_array(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def packed_lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """Like `list_array`, with each list as one binary value of little-endian unsigned 32-bit integers."""
    return Texts(values.astype("<u4").view(np.uint8), 4 * bounds).to_arrow()


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of `list_array`. A null list is empty."""
    return (
        lengths_to_bounds(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten().to_numpy(),
    )


@dataclass(frozen=True)
class Texts:
    """Byte strings laid end to end: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """A view of a string or binary column without nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def chunks(self, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Whole texts in portions of about `size` bytes, each with the rows that it covers."""
        for rows in chunk_slices(self.bounds, size):
            bounds = self.bounds[rows.start : rows.stop + 1]
            yield rows, Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def ascii_lower(self) -> "Texts":
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def words(self, in_word: np.ndarray = NON_WHITESPACE_MASK) -> "Words":
        """The longest runs, within one text, of the byte values that `in_word` marks."""
        inside = in_word.take(self.data)
        continued = np.zeros(len(inside) + 1, dtype=bool)
        continued[1:-1] = inside[1:] & inside[:-1]
        continued[self.bounds] = False
        starts = np.flatnonzero(inside & ~continued[:-1])
        ends = np.flatnonzero(inside & ~continued[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Spans of `data`. Text `i` has the words `bounds[i]` to `bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first and the end word of every run of `length` words, and the bounds of each text's runs.

        A text of fewer words, but not none, is one run.
        """
        counts = np.diff(self.bounds)
        runs = np.maximum(counts - length + 1, counts > 0)
        firsts = ranges(self.bounds[:-1], runs)
        return (
            firsts,
            firsts + np.repeat(np.minimum(counts, length), runs),
            lengths_to_bounds(runs),
        )

    def joined(self, firsts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """The given runs of words, each joined by single spaces."""
        lengths = self.ends - self.starts + 1
        bounds = lengths_to_bounds(lengths)
        spaced = self.data.take(ranges(self.starts, lengths), mode="clip")
        spaced[bounds[1:] - 1] = SPACE
        return map(
            spaced.tobytes().__getitem__,
            map(slice, bounds[firsts].tolist(), (bounds[ends] - 1).tolist()),
        )


class MemoizedArrayFunction:
    """Applies a function from one Arrow array to another only to distinct values that it has not seen.

    It stops taking in values at `capacity` bytes. By then it holds the frequent ones.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], capacity: int = 16 << 20
    ):
        self._function = function
        self._capacity = capacity
        self._keys = pa.array([], pa.binary())
        self._values = function(self._keys)

    def __call__(self, keys: pa.Array) -> pa.Array:
        coded = keys.dictionary_encode()
        matches = pc.index_in(self._keys, coded.dictionary).fill_null(-1).to_numpy()
        places = np.full(len(coded.dictionary), -1)
        places[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        unseen = coded.dictionary.filter(places < 0)
        places[places < 0] = len(self._keys) + np.arange(len(unseen))
        values = pa.concat_arrays([self._values, self._function(unseen)])
        if self._keys.nbytes + self._values.nbytes < self._capacity:
            self._keys, self._values = pa.concat_arrays([self._keys, unseen]), values
        return values.take(places[coded.indices.to_numpy()])
