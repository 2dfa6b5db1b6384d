"""Vectorized comparison of many pairs of shingle sequences, using the few runs of shingles that each pair shares."""

from typing import NamedTuple

import numpy as np

from touchledger.llm.arrays import lengths_to_bounds, ranges, run_bounds

# Sentinel position for a shingle missing from the target (`own`) side. ABSENT + 1 is never a valid position.
ABSENT = -2


class SharedRuns(NamedTuple):
    """Runs of `size` matching shingles, sorted by `pair` and `source`.

    Each run starts at position `own` in the target sequence and at position `source` in the source sequence.
    """

    pair: np.ndarray
    own: np.ndarray
    source: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, positions: np.ndarray) -> "SharedRuns":
        """Build runs from `positions`, which has one row per pair with the target position of each source shingle."""
        flat = positions.ravel()
        width = positions.shape[1]
        is_shared = flat != ABSENT
        is_boundary = np.ones(len(flat) + 1, dtype=bool)
        is_boundary[1:-1] = flat[1:] != flat[:-1] + 1
        is_boundary[::width] = True
        first_indices = np.flatnonzero(is_shared & is_boundary[:-1])
        last_indices = np.flatnonzero(is_shared & is_boundary[1:])
        pair, source = np.divmod(first_indices, width)
        return cls(
            pair,
            flat[first_indices].astype(np.int64),
            source,
            last_indices - first_indices + 1,
        )

    def tangled_pairs(self) -> np.ndarray:
        """Return the pairs whose runs are adjacent, overlap, or are ordered differently on the two sides."""
        gaps = np.minimum(np.diff(self.own), np.diff(self.source)) - self.size[:-1]
        return self.pair[1:][(gaps <= 0) & (np.diff(self.pair) == 0)]

    def alike_stretches(
        self, is_selected: np.ndarray, min_length: int, min_similarity: float
    ) -> list[tuple[int, slice]]:
        """Return `(pair, span)` for each target span that is similar to a source range and contains a selected run.

        Spans are at least `min_length` shingles long. A pair with a selected run must not be in `tangled_pairs`
        or have a duplicate shingle on either side.
        """
        candidate_pairs = (
            self.pair[is_selected & self._may_be_in_stretch(min_length, min_similarity)]
            if is_selected.any()
            else []
        )
        if not len(candidate_pairs):
            return []
        run_indices = np.flatnonzero(np.isin(self.pair, candidate_pairs, kind="table"))
        runs = SharedRuns(*(column[run_indices] for column in self))
        selected_cumsum = lengths_to_bounds(is_selected[run_indices])
        first_runs, last_runs = runs._stretches(min_length, min_similarity)
        spans = np.stack(
            [
                runs.pair[first_runs],
                runs.own[first_runs],
                runs.own[last_runs] + runs.size[last_runs],
            ],
            axis=1,
        )
        spans = spans[selected_cumsum[last_runs + 1] > selected_cumsum[first_runs]]
        return [(pair, slice(start, end)) for pair, start, end in spans.tolist()]

    def _may_be_in_stretch(self, min_length: int, min_similarity: float) -> np.ndarray:
        """Flag runs that are long enough alone, or that border a gap whose penalty the surrounding runs may offset.

        A source range either covers its side of a gap or excludes one of the two runs bordering that gap.
        """
        match_score = 1000
        unit_cost = int(1000 * min_similarity)
        left_sizes = self.size[:-1]
        right_sizes = self.size[1:]
        scores = (match_score - unit_cost) * self.size
        source_penalties = np.minimum(
            unit_cost * (np.diff(self.source) - left_sizes),
            match_score * np.minimum(left_sizes, right_sizes),
        )
        gap_penalties = (
            unit_cost * np.maximum(np.diff(self.own) - left_sizes, 0) + source_penalties
        )
        # Make the penalty between different pairs too large to offset.
        gap_penalties[np.diff(self.pair) > 0] = scores.sum() + 1
        totals = np.cumsum(scores - np.append(0, gap_penalties))
        can_span_gap = (
            np.minimum.accumulate(totals - scores)[:-1]
            <= np.maximum.accumulate(totals[:0:-1])[::-1]
        )
        return (
            (self.size >= min_length)
            | np.append(can_span_gap, False)
            | np.append(False, can_span_gap)
        )

    def _stretches(
        self, min_length: int, min_similarity: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the first and last run of each similar span.

        A span that is not similar to any source range is split at its widest gap. The longest similar spans are
        then chosen greedily from the remaining runs, left to right.
        """
        bounds = run_bounds(self.pair)
        is_similar = self._alike_table(bounds, min_length, min_similarity)
        last_run_by_first = np.full(len(self.pair), -1)
        is_assigned = np.zeros(len(self.pair), dtype=bool)
        gaps = np.diff(self.own) - self.size[:-1]
        first_runs = bounds[:-1]
        last_runs = bounds[1:] - 1
        span_start_cumsum = lengths_to_bounds(is_similar.any(axis=0))
        while len(first_runs):
            is_match = is_similar[last_runs - first_runs, first_runs]
            last_run_by_first[first_runs[is_match]] = last_runs[is_match]
            is_assigned[
                ranges(first_runs[is_match], (last_runs - first_runs + 1)[is_match])
            ] = True
            should_split = (
                ~is_match
                & (span_start_cumsum[last_runs + 1] > span_start_cumsum[first_runs])
                & (first_runs < last_runs)
            )
            first_runs = first_runs[should_split]
            last_runs = last_runs[should_split]
            gap_indices = ranges(first_runs, last_runs - first_runs)
            group_bounds = lengths_to_bounds(last_runs - first_runs)
            widest_gaps = np.flatnonzero(
                gaps[gap_indices]
                == np.maximum.reduceat(gaps[gap_indices], group_bounds[:-1]).repeat(
                    last_runs - first_runs
                )
            )
            tie_bounds = np.searchsorted(widest_gaps, group_bounds)
            split_points = gap_indices[
                widest_gaps[(tie_bounds[:-1] + tie_bounds[1:]) // 2]
            ]
            first_runs = np.append(first_runs, split_points + 1)
            last_runs = np.append(split_points, last_runs)

        offsets, first_runs = np.nonzero(is_similar & ~is_assigned)
        assigned_cumsum = lengths_to_bounds(is_assigned)
        max_last_run = np.full(len(is_assigned), -1)
        is_available = (
            assigned_cumsum[first_runs + offsets + 1] == assigned_cumsum[first_runs]
        )
        np.maximum.at(
            max_last_run, first_runs[is_available], (first_runs + offsets)[is_available]
        )
        first_runs = np.flatnonzero(max_last_run >= 0)
        while len(first_runs):
            group_bounds = run_bounds(self.pair[first_runs])
            leftmost = first_runs[group_bounds[:-1]]
            last_run_by_first[leftmost] = max_last_run[leftmost]
            first_runs = first_runs[
                first_runs > max_last_run[leftmost].repeat(np.diff(group_bounds))
            ]
        return (
            np.flatnonzero(last_run_by_first >= 0),
            last_run_by_first[last_run_by_first >= 0],
        )

    def _alike_table(
        self, bounds: np.ndarray, min_length: int, min_similarity: float
    ) -> np.ndarray:
        """Build a table where `[offset, first]` is true if runs `first` to `first + offset` form a similar span.

        A span of at least `min_length` is similar to a source range if the total size of some consecutive runs in
        it is at least `min_similarity` times the sum of the span's length and the source gaps between those runs.
        """
        run_counts = np.diff(bounds)
        is_similar = np.zeros((run_counts.max(initial=0), len(self.pair)), dtype=bool)
        gap_penalties = min_similarity * (np.diff(self.source) - self.size[:-1])
        ends = self.own + self.size
        has_next = np.append(np.diff(self.pair) == 0, False)
        first_runs = np.arange(len(self.pair))
        scores = self.size
        best_scores = self.size
        for offset, row in enumerate(is_similar):
            span_lengths = ends[first_runs + offset] - self.own[first_runs]
            row[first_runs] = (span_lengths >= min_length) & (
                best_scores >= min_similarity * span_lengths - 1e-9
            )
            active = np.flatnonzero(has_next[first_runs + offset])
            first_runs = first_runs[active]
            scores = (
                np.maximum(scores[active] - gap_penalties[first_runs + offset], 0)
                + self.size[first_runs + (offset + 1)]
            )
            best_scores = np.maximum(best_scores[active], scores)
        return is_similar
