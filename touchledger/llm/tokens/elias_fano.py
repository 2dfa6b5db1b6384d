"""Elias-Fano encoding of non-decreasing integers, with a select index for random access.

`n` values up to `u` take about 2.5 + log2(u / n) bits each. The low bits of each value are stored verbatim.
Its high part `h` is stored by setting bit `h + i` of a bit vector, so value `i` is recovered from the `i`-th set
bit (Vigna, "Quasi-succinct indices", WSDM 2013).
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# The select index stores the position of every 64th set bit.
SAMPLE_STEP = 64

# Header fields: value count, low bits per value, and number of 64-bit words in the bit vector.
_HEADER_FORMAT = "<III"


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of unsigned 64-bit integers."""
        values = values.astype("<u8")
        if not len(values) or (values[1:] < values[:-1]).any():
            raise ValueError(
                "Elias-Fano coding needs one or more values in ascending order"
            )
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        bit_vector = np.zeros((positions[-1] // 64 + 1) * 64, dtype=bool)
        bit_vector[positions] = True
        lows = np.packbits(_bits(values)[:, :low_bits], bitorder="little")
        highs = np.packbits(bit_vector, bitorder="little").view("<u8")
        return cls(
            len(values), low_bits, lows, highs, positions[::SAMPLE_STEP].astype("<u4")
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        count, low_bits, n_words = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        sections = (
            ("u1", -(-count * low_bits // 8)),
            ("<u8", n_words),
            ("<u4", -(-count // SAMPLE_STEP)),
        )
        arrays = (
            np.frombuffer(stream.read(size * np.dtype(dtype).itemsize), dtype, size)
            for dtype, size in sections
        )
        return cls(count, low_bits, *arrays)

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, self.low_bits, len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding any others."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"there are {self.count} values")
        values = (self._select(indices) - indices).astype(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            positions = indices * self.low_bits + bit
            values |= (self.lows[positions >> 3] >> (positions & 7) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bits with the given ranks: scan by word from the preceding sample, then within the word."""
        samples = self.samples[ranks // SAMPLE_STEP].astype(np.uint64)
        word_idx = (samples >> 6).astype(np.int64)
        to_skip = ranks % SAMPLE_STEP + np.bitwise_count(
            self.highs[word_idx] & ((np.uint64(1) << (samples & 63)) - 1)
        )
        active = np.arange(len(ranks))
        while len(
            active := active[
                np.bitwise_count(self.highs[word_idx[active]]) <= to_skip[active]
            ]
        ):
            to_skip[active] -= np.bitwise_count(self.highs[word_idx[active]])
            word_idx[active] += 1
        prefix_counts = _bits(self.highs[word_idx]).cumsum(axis=1, dtype=np.uint8)
        return 64 * word_idx + (prefix_counts > to_skip[:, None]).argmax(axis=1)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)
