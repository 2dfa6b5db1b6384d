"""Split texts into short fragments so that identical byte windows can be grouped by a shared key.

Each window selects an *anchor*, a substring slightly over half its length, using a minimizer scheme that depends
only on the window's bytes (Groot Koerkamp and Pibiri, "The mod-minimizer", WABI 2024). Consecutive windows usually
select the same anchor, and together form a *fragment*. Each window belongs to exactly one fragment, and identical
windows belong to fragments with identical anchors.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from touchledger.llm.arrays import (
    ODD_MULTIPLIER,
    Texts,
    sliding_uint64,
    mix64,
    ranges,
    run_bounds,
)

MAX_WINDOW = 160

# Sized so that positions within a block fit in 16 bits.
_BLOCK = (1 << 16) - MAX_WINDOW


@dataclass(frozen=True)
class FragmentShape:
    """Fragment and anchor sizes derived from the `window` length."""

    window: int

    def __post_init__(self):
        if not 1 <= self.window <= MAX_WINDOW:
            raise ValueError(f"a window has between 1 and {MAX_WINDOW} bytes")

    @property
    def probe(self) -> int:
        """Length of the substrings whose minimum hash determines the anchor."""
        return min(8, (self.window + 2) // 3)

    @property
    def choices(self) -> int:
        """Number of candidate anchors per window, which is also the maximum number of windows per fragment."""
        return (self.window - self.probe) // 2 + 1

    @property
    def anchor(self) -> int:
        return self.window - self.choices + 1

    @property
    def width(self) -> int:
        return self.window + self.choices - 1


@dataclass(frozen=True)
class Fragments:
    """A batch of fragments. Each row of `cells` holds a length, an anchor column and the bytes, left-padded with zeros.

    `ends` holds each fragment's end offset in the document given by `doc_ids`. In periodic text, a fragment can also
    represent a run of its own duplicates, spaced at most one window apart, that extends `leads` bytes further back.
    """

    shape: FragmentShape
    cells: np.ndarray
    doc_ids: np.ndarray
    ends: np.ndarray
    leads: np.ndarray

    @classmethod
    def cut(
        cls,
        shape: FragmentShape,
        texts: Texts,
        doc_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> "Fragments":
        """Split `texts` into fragments. `offsets` gives the start of each text within its document."""
        run_starts, anchors = _find_anchor_runs(shape, texts.data)
        bounds = np.concatenate([run_starts, texts.bounds])
        bounds.sort(kind="stable")
        starts = bounds[:-1]
        text_idx = (
            np.minimum(np.searchsorted(texts.bounds, starts, side="right"), len(texts))
            - 1
        )
        ends = np.minimum(bounds[1:] + shape.window - 1, texts.bounds[text_idx + 1])
        has_full_window = ends - starts >= shape.window
        starts = starts[has_full_window]
        ends = ends[has_full_window]
        text_idx = text_idx[has_full_window]
        anchor_cols = (
            anchors[np.searchsorted(run_starts, starts, side="right") - 1]
            - ends
            + shape.width
            + 2
        )
        cells = _build_cells(shape, texts.data, ends, ends - starts, anchor_cols)
        return cls(
            shape,
            cells,
            doc_ids[text_idx],
            ends - texts.bounds[text_idx] + offsets[text_idx],
            np.zeros_like(ends),
        )

    @classmethod
    def concatenate(cls, parts: Iterable["Fragments"]) -> "Fragments":
        shapes, *columns = zip(
            *(
                (part.shape, part.cells, part.doc_ids, part.ends, part.leads)
                for part in parts
            )
        )
        return cls(shapes[0], *map(np.concatenate, columns))

    def __len__(self) -> int:
        return len(self.ends)

    def __getitem__(self, rows: np.ndarray | slice) -> "Fragments":
        rows = np.arange(len(self))[rows]
        cells = self.cells.take(rows, axis=0)
        return Fragments(
            self.shape, cells, self.doc_ids[rows], self.ends[rows], self.leads[rows]
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.cells[:, 0].astype(np.int64)

    def anchor_hashes(self) -> np.ndarray:
        return self._hashes(self.cells[:, 1], self.shape.anchor)

    def context_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and the hashes of their anchors extended with left or right context.

        Every window covers the full context on at least one side of its anchor, so fragments that share a window
        also share a hash.
        """
        context_len = self.shape.choices // 2
        cols = self.cells[:, 1].astype(np.int64)
        left = np.flatnonzero(cols - context_len >= self.cells.shape[1] - self.lengths)
        right = np.flatnonzero(
            cols + self.shape.anchor + context_len <= self.cells.shape[1]
        )
        rows = np.concatenate([left, right])
        starts = np.concatenate([cols[left] - context_len, cols[right]])
        return rows, self[rows]._hashes(starts, self.shape.anchor + context_len)

    def last_window_hashes(self) -> np.ndarray:
        return self._hashes(self.cells.shape[1] - self.shape.window, self.shape.window)

    def single_windows(self) -> "Fragments":
        """Explode the batch into one fragment per window."""
        counts = self.lengths - self.shape.window + 1
        rows = np.repeat(np.arange(len(self)), counts)
        shifts = ranges(np.zeros_like(counts), counts)
        ends = (rows + 1) * self.cells.shape[1] - shifts
        lengths = np.full(len(rows), self.shape.window)
        cells = _build_cells(
            self.shape, self.cells.ravel(), ends, lengths, self.cells[rows, 1] + shifts
        )
        return Fragments(
            self.shape,
            cells,
            self.doc_ids[rows],
            self.ends[rows] - shifts,
            self.leads[rows],
        )

    def kinds(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the fragments and return each fragment's code and the minimum document ID per code."""
        row_type = pa.binary(self.cells.shape[1])
        encoded = pa.Array.from_buffers(
            row_type, len(self), [None, pa.py_buffer(self.cells.ravel())]
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, self.doc_ids)
        return codes, min_doc_ids

    def collapse(self) -> tuple["Fragments", np.ndarray]:
        """Deduplicate fragments, keeping the copies with the lowest document ID and merging nearby ones into runs.

        Duplicates from other documents are returned as spans, in an array with three rows: document ID, start and end.
        """
        codes, min_doc_ids = self.kinds()
        in_later_doc = min_doc_ids[codes] < self.doc_ids
        first_ends = self.ends - self.leads
        duplicate_spans = np.stack(
            [self.doc_ids, first_ends - self.lengths, self.ends]
        )[:, in_later_doc]

        keep_mask = ~in_later_doc
        leads = self.leads.copy()
        duplicate_rows = np.flatnonzero(
            keep_mask & (np.bincount(codes, keep_mask)[codes] > 1)
        )
        duplicate_rows = duplicate_rows[
            np.lexsort([self.ends[duplicate_rows], codes[duplicate_rows]])
        ]
        has_gap = (
            first_ends[duplicate_rows] - np.roll(self.ends[duplicate_rows], 1)
            > self.shape.window
        )
        bounds = run_bounds(codes[duplicate_rows], np.cumsum(has_gap))
        last_rows = duplicate_rows[bounds[1:] - 1]
        keep_mask[duplicate_rows], keep_mask[last_rows] = False, True
        leads[last_rows] = self.ends[last_rows] - np.minimum.reduceat(
            first_ends[duplicate_rows], bounds[:-1]
        )
        return replace(self, leads=leads)[keep_mask], duplicate_spans

    def _hashes(self, start_cols: np.ndarray | int, length: int) -> np.ndarray:
        words = sliding_uint64(self.cells.ravel())
        starts = np.arange(len(self)) * self.cells.shape[1] + start_cols
        hashes = np.zeros(len(self), dtype=np.uint64)
        for pos in range(0, length, 8):
            hashes = (
                hashes
                ^ hashes >> 29
                ^ words[starts + pos] << 8 * max(pos + 8 - length, 0)
            ) * ODD_MULTIPLIER
        return mix64(hashes)


def _build_cells(
    shape: FragmentShape,
    data: np.ndarray,
    ends: np.ndarray,
    lengths: np.ndarray,
    anchor_cols: np.ndarray,
) -> np.ndarray:
    row_size = shape.width + 2
    cells = sliding_window_view(
        np.concatenate([np.zeros(row_size, dtype=np.uint8), data]), row_size
    )[ends]
    suffix_masks = np.tri(row_size + 1, row_size, -1, dtype=np.uint8)[:, ::-1].copy()
    cells *= suffix_masks[lengths]
    cells[:, 0], cells[:, 1] = lengths, anchor_cols
    return cells


def _find_anchor_runs(
    shape: FragmentShape, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the first window and of the anchor for each run of windows that share an anchor."""
    words = sliding_uint64(data)
    num_probes = shape.window - shape.probe + 1
    positions = np.arange(1 << 16, dtype=np.uint32)
    starts = [np.empty(0, dtype=np.int64)]
    anchors = [np.empty(0, dtype=np.int64)]
    for offset in range(0, len(data) - shape.window + 1, _BLOCK):
        hashes = (
            (words[offset : offset + _BLOCK + num_probes - 1] << 64 - 8 * shape.probe)
            * ODD_MULTIPLIER
        ) >> 48
        rolling_min = hashes.astype(np.uint32) << 16 | positions[: len(hashes)]
        span = 1
        while span < num_probes:
            step = min(span, num_probes - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        anchor_pos = rolling_min & 0xFFFF
        anchor_pos -= np.uint32(shape.choices) * (
            anchor_pos - positions[: len(anchor_pos)] >= shape.choices
        )
        run_starts = run_bounds(anchor_pos)[:-1]
        starts.append(offset + run_starts)
        anchors.append(offset + anchor_pos[run_starts].astype(np.int64))
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    run_starts = run_bounds(anchors)[:-1]
    return starts[run_starts], anchors[run_starts]
