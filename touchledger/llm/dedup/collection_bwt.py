"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of many short strings.

The BWT lists the symbol preceding each suffix, over all suffixes of all strings in sorted order. It is built
column by column: step `j` inserts the suffixes of length `j`, one per string, by streaming the previous step's
file, merging in the new entries and writing the next file. The same pass computes the position of each string's
next suffix and its LCP with its neighbors, so suffixes are never compared directly (Cox, Garofalo, Rosone and
Sciortino, "Lightweight LCP construction for very large collections of strings", 2016).
"""

import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

from touchledger.llm.arrays import lengths_to_bounds
from touchledger.storage.task_files import resolve_uri

BLOCK_ENTRIES = 1 << 17

# Symbols are byte values plus one. `START` is the sentinel that precedes each full string.
START = 0
_SYMBOLS = 257
ENTRY_DTYPE = np.dtype([("symbol", "<u2"), ("lcp", "<u2")])


class _Insertions(NamedTuple):
    """Suffixes to insert, sorted by position (`places`), and their LCPs with the previous and next entries."""

    places: np.ndarray
    strings: np.ndarray
    with_previous: np.ndarray
    with_next: np.ndarray


def build_bwt(
    strings: np.ndarray,
    lengths: np.ndarray,
    scratch_uri: str,
    block_size: int = BLOCK_ENTRIES,
) -> np.ndarray:
    """Return one `ENTRY_DTYPE` record per suffix, empty suffixes first. Ties are ordered by string index.

    Row `i` of the byte matrix `strings` holds a right-aligned string of `lengths[i]` bytes. Intermediate files
    are written to a temporary directory under `scratch_uri`, which is deleted on exit.
    """
    filesystem, temp_dir = resolve_uri(f"{scratch_uri}/transform-{uuid.uuid4().hex}")
    filesystem.create_dir(temp_dir)
    try:
        filesystem.open_output_stream(f"{temp_dir}/0").close()
        string_ids = np.arange(len(strings))
        zero_lcps = np.zeros(len(strings), dtype=np.uint16)
        insertions, step, num_entries = (
            _Insertions(string_ids, string_ids, zero_lcps, zero_lcps),
            0,
            0,
        )
        while len(insertions.places):
            column = strings[
                insertions.strings, max(strings.shape[1] - 1 - step, 0)
            ].astype(np.uint16)
            symbols = np.where(lengths[insertions.strings] > step, column + 1, START)
            num_entries += len(symbols)
            scanner = _RankScanner(symbols)
            with filesystem.open_input_stream(
                f"{temp_dir}/{step}"
            ) as input_stream, filesystem.open_output_stream(
                f"{temp_dir}/{step + 1}"
            ) as output_stream:
                for entries, insertion_ids, positions in _merge_blocks(
                    input_stream, insertions, symbols, num_entries, block_size
                ):
                    output_stream.write(entries.view(np.uint8))
                    scanner.read(entries, insertion_ids, positions)
            filesystem.delete_file(f"{temp_dir}/{step}")
            insertions, step = (
                scanner.next_insertions(insertions.strings, len(strings)),
                step + 1,
            )
        with filesystem.open_input_stream(f"{temp_dir}/{step}") as result_stream:
            return np.frombuffer(result_stream.read(), ENTRY_DTYPE)
    finally:
        filesystem.delete_dir(temp_dir)


def iter_suffix_ranks(
    entries: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, string IDs, suffix ranks) for each suffix length from 1, omitting shorter strings."""
    lf_mapping = np.empty(len(entries), dtype=np.int64)
    lf_mapping[_argsort_symbols(entries["symbol"])] = np.arange(len(entries))
    string_ids = ranks = np.arange(len(lengths))
    for suffix_length in range(1, int(lengths.max(initial=0)) + 1):
        has_suffix = lengths[string_ids] >= suffix_length
        string_ids = string_ids[has_suffix]
        ranks = lf_mapping[ranks[has_suffix]]
        yield suffix_length, string_ids, ranks


def _merge_blocks(
    input_stream: BinaryIO,
    insertions: _Insertions,
    symbols: np.ndarray,
    num_entries: int,
    block_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge `insertions` into the previous BWT, yielding (entries, insertion IDs, positions in block) per block."""
    for start in range(0, num_entries, block_size):
        end = min(start + block_size, num_entries)
        insertion_ids = np.arange(*np.searchsorted(insertions.places, [start, end]))
        predecessor_slice = slice(
            *np.searchsorted(insertions.places, [start - 1, end - 1])
        )
        positions = insertions.places[insertion_ids] - start
        entries = np.empty(end - start, dtype=ENTRY_DTYPE)
        is_existing = np.ones(end - start, dtype=bool)
        is_existing[positions] = False
        entries.view("<u4")[is_existing] = np.frombuffer(
            input_stream.read(ENTRY_DTYPE.itemsize * (len(entries) - len(positions))),
            "<u4",
        )
        entries["lcp"][insertions.places[predecessor_slice] + 1 - start] = (
            insertions.with_next[predecessor_slice]
        )
        entries["lcp"][positions], entries["symbol"][positions] = (
            insertions.with_previous[insertion_ids],
            symbols[insertion_ids],
        )
        yield entries, insertion_ids, positions


class _RankScanner:
    """Compute each inserted entry's rank among entries with the same symbol, and the minimum LCP over the
    range to the nearest such entry on each side.

    Only the last entry for each symbol, and the minimum LCP between those entries, carries over between blocks.
    """

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols
        self._ranks = np.zeros(len(symbols), dtype=np.int64)
        self._with_previous, self._with_next = np.zeros(
            (2, len(symbols) + 1), dtype=np.uint16
        )
        self._counts = np.zeros(_SYMBOLS, dtype=np.int64)
        self._last = np.empty(0, dtype=ENTRY_DTYPE)
        self._last_owners = np.empty(0, dtype=np.int32)

    def read(
        self, block: np.ndarray, insertion_ids: np.ndarray, positions: np.ndarray
    ) -> None:
        symbols, lcp = (
            np.concatenate([self._last[field], block[field]])
            for field in ENTRY_DTYPE.names
        )
        # Existing entries map to -1, the unused last slot of the result arrays.
        result_slots = np.concatenate(
            [self._last_owners, np.full(len(block), -1, dtype=np.int32)]
        )
        result_slots[len(self._last) + positions] = insertion_ids
        order = _argsort_symbols(symbols)
        bucket_starts = np.searchsorted(
            symbols, np.arange(_SYMBOLS + 1, dtype=symbols.dtype), sorter=order
        )
        self._counts[self._last["symbol"]] -= 1

        is_inserted = (result_slots >= 0).take(order)
        sorted_positions = np.flatnonzero(is_inserted)
        inserted_indices = order[sorted_positions]
        self._ranks[result_slots[inserted_indices]] = (
            self._counts[symbols[inserted_indices]]
            + sorted_positions
            - bucket_starts[symbols[inserted_indices]]
        )

        pair_starts = np.flatnonzero(is_inserted[:-1] | is_inserted[1:])
        left = order[pair_starts]
        right = order[pair_starts + 1]
        is_same_symbol = symbols[left] == symbols[right]
        left = left[is_same_symbol]
        right = right[is_same_symbol]
        self._with_next[result_slots[left]] = self._with_previous[
            result_slots[right]
        ] = 1 + _range_minima(lcp, left + 1, right + 1)

        self._counts += np.diff(bucket_starts)
        last_indices = np.sort(order[np.unique(bucket_starts)[1:] - 1])
        self._last, self._last_owners = (
            np.empty(len(last_indices), dtype=ENTRY_DTYPE),
            result_slots[last_indices],
        )
        self._last["symbol"], self._last["lcp"] = symbols[
            last_indices
        ], np.minimum.reduceat(lcp, np.append(0, last_indices[:-1] + 1))

    def next_insertions(
        self, string_ids: np.ndarray, num_empty_suffixes: int
    ) -> _Insertions:
        bucket_starts = lengths_to_bounds(
            np.append(num_empty_suffixes, self._counts[1:])
        )
        active_indices = _argsort_symbols(self._symbols)[
            np.count_nonzero(self._symbols == START) :
        ]
        positions = (
            bucket_starts[self._symbols[active_indices]] + self._ranks[active_indices]
        )
        return _Insertions(
            positions,
            string_ids[active_indices],
            self._with_previous[active_indices],
            self._with_next[active_indices],
        )


def _argsort_symbols(symbols: np.ndarray) -> np.ndarray:
    """Return a stable argsort. UTF-8 never contains byte 255, so its symbols can use the faster single-byte sort."""
    return np.argsort(
        symbols.astype(np.min_scalar_type(symbols.max(initial=0))), kind="stable"
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Ranges are processed right to left so `reduceat` skips the gaps."""
    order = np.argsort(-starts)
    endpoints = np.stack([starts[order], ends[order]], axis=1).ravel()
    minima = np.empty(len(starts), dtype=values.dtype)
    minima[order] = np.minimum.reduceat(np.append(values, values[:1]), endpoints)[::2]
    return minima
