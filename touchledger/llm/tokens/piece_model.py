"""SentencePiece model wrapper with a normaliser that tracks the source offset of every byte."""

import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from touchledger.llm.arrays import SPACE, Texts, lengths_to_bounds, segment_ids, ranges

SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE, _USER_DEFINED, _BYTE = 2, 4, 6
# Appending this normaliser message to a model file disables the character map, dummy prefix and space collapsing.
_NO_NORMALISATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


@dataclass(frozen=True)
class Normalised:
    """Normalised `texts` aligned to their source. `origins` holds each byte's offset in its source text, and
    `ends` holds the source offset at which each text's last piece ends.
    """

    texts: Texts
    origins: np.ndarray
    ends: np.ndarray

    def without(self, positions: np.ndarray) -> "Normalised":
        """Drop the bytes at `positions`, which must be in ascending order."""
        if not len(positions):
            return self
        bounds = self.texts.bounds - np.searchsorted(positions, self.texts.bounds)
        texts = Texts(np.delete(self.texts.data, positions), bounds)
        return Normalised(texts, np.delete(self.origins, positions), self.ends)


class CharacterMap:
    """A precompiled character map: a double-array trie of source strings, followed by NUL-terminated replacements.

    Strings in `protected` are never rewritten.
    """

    def __init__(self, charsmap: bytes, protected: list[bytes]):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._has_leaf = units & 0x100 > 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._replacements = np.frombuffer(charsmap[4 + trie_size :], np.uint8)
        self._replacement_ends = np.flatnonzero(self._replacements == 0)
        longest_first = b"|".join(
            map(re.escape, sorted(protected, key=len, reverse=True))
        )
        self._protected = re.compile(b"(?=(%s))" % longest_first) if protected else None

    def apply(self, texts: Texts) -> Normalised:
        """Apply the replacement rules from left to right using longest-prefix matching."""
        data = texts.data
        text_lengths = np.diff(texts.bounds)
        origins = np.arange(len(data), dtype=np.int32) - np.repeat(
            texts.bounds[:-1].astype(np.int32), text_lengths
        )
        continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
        for _ in range(3):
            origins[continuation_positions] = origins[continuation_positions - 1]
        starts, lengths, values = self._rewrites(texts)
        if not len(starts):
            return Normalised(texts, origins, text_lengths)

        origins[ranges(starts, lengths)] = np.repeat(origins[starts], lengths)
        starts = starts[values >= 0]
        lengths = lengths[values >= 0]
        values = values[values >= 0]
        new_lengths = (
            self._replacement_ends[np.searchsorted(self._replacement_ends, values)]
            - values
        )
        repeats = np.ones(len(data), dtype=np.int64)
        repeats[ranges(starts, lengths)] = 0
        repeats[starts] = new_lengths
        new_offsets = lengths_to_bounds(repeats)
        rewritten = np.repeat(data, repeats)
        rewritten[ranges(new_offsets[starts], new_lengths)] = self._replacements[
            ranges(values, new_lengths)
        ]
        return Normalised(
            Texts(rewritten, new_offsets[texts.bounds]),
            np.repeat(origins, repeats),
            text_lengths,
        )

    def _rewrites(self, texts: Texts) -> np.ndarray:
        """Return the start, length and replacement offset (-1 if none) of each leftmost non-overlapping match."""
        matches = self._longest_prefixes(texts) if len(self._labels) else {}
        if self._protected:
            content = texts.data.tobytes()
            for bounds in pairwise(texts.bounds.tolist()):
                matches |= {
                    match.start(): (len(match[1]), -1)
                    for match in self._protected.finditer(content, *bounds)
                }
        selected, last_end = [], 0
        for start, (length, value) in sorted(matches.items()):
            if start >= last_end:
                selected.append((start, length, value))
                last_end = start + length
        return np.array(selected, dtype=np.int64).reshape(-1, 3).T

    def _longest_prefixes(self, texts: Texts) -> dict[int, tuple[int, int]]:
        """Find the longest match starting at each character with a vectorised trie traversal."""
        starts = np.flatnonzero(texts.data & 0xC0 != 0x80)
        max_depth = texts.bounds[segment_ids(texts.bounds)[starts] + 1] - starts
        nodes, matches, depth = np.full(len(starts), self._offsets[0]), {}, 0
        while len(starts):
            labels = texts.data[starts + depth]
            nodes ^= labels
            is_match = self._labels[nodes] == labels
            starts, max_depth, nodes, depth = (
                starts[is_match],
                max_depth[is_match],
                nodes[is_match],
                depth + 1,
            )
            has_leaf = self._has_leaf[nodes]
            nodes ^= self._offsets[nodes]
            leaf_matches = zip(
                starts[has_leaf].tolist(), self._values[nodes[has_leaf]].tolist()
            )
            matches |= {start: (depth, value) for start, value in leaf_matches}
            starts = starts[max_depth > depth]
            nodes = nodes[max_depth > depth]
            max_depth = max_depth[max_depth > depth]
        return matches


class PieceModel:
    """Normalises texts and delegates splitting the normalised words into pieces to SentencePiece."""

    def __init__(self, content: bytes):
        model = _parse_proto_fields(content)
        trainer, normaliser = (
            _parse_singular_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALISER)
        )
        if trainer.get(_SPACE_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "only models that mark spaces at the start of a piece are supported"
            )
        pieces = [
            (piece[_PIECE_TEXT], piece.get(_PIECE_TYPE))
            for piece in map(_parse_singular_fields, model[_PIECES])
        ]
        unescaped = [
            b"?" if piece_type == _BYTE else text.replace(SPACE_MARK.encode(), b" ")
            for text, piece_type in pieces
        ]
        protected = [text for text, piece_type in pieces if piece_type == _USER_DEFINED]

        self._map = CharacterMap(normaliser.get(_CHARACTER_MAP, b""), protected)
        self._dummy_prefix = normaliser.get(_DUMMY_PREFIX, True)
        self._squeeze_spaces = normaliser.get(_SQUEEZE_SPACES, True)
        # Unigram models break ties using scores summed over the whole text, so only BPE can encode word by word.
        self._by_word = trainer.get(_MODEL_TYPE) == _BPE and not any(
            b" " in text.lstrip(b" ") for text in unescaped
        )
        self._lengths = np.array(list(map(len, unescaped)), dtype=np.int32)
        self._library = SentencePieceProcessor(model_proto=content + _NO_NORMALISATION)
        self.vocabulary_size, self.begin_id, self.end_id = (
            len(pieces),
            self._library.bos_id(),
            self._library.eos_id(),
        )

    def normalise(self, texts: Texts) -> Normalised:
        """Normalise texts as the model's own normaliser does, but emit plain spaces instead of `SPACE_MARK`."""
        result = self._map.apply(texts)
        if self._squeeze_spaces:
            result = _strip_trailing_spaces(_unescape_spaces(_collapse_spaces(result)))
        else:
            result = _unescape_spaces(result)
        return _add_leading_space(result) if self._dummy_prefix else result

    def words(self, normalised: Texts) -> tuple[pa.Array, np.ndarray]:
        """Return segments that no piece crosses, with their leading spaces, and the offsets that group them by text."""
        is_boundary = np.zeros(len(normalised.data) + 1, dtype=bool)
        if self._by_word:
            is_boundary[1:-1] = (normalised.data[1:] == SPACE) & (
                normalised.data[:-1] != SPACE
            )
        is_boundary[normalised.bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        return Texts(normalised.data, split_offsets).to_arrow(), np.searchsorted(
            split_offsets, normalised.bounds
        )

    def pre_tokens(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        return self.words(self.normalise(texts).texts)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each normalised word."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        return pa.array(
            self._library.encode(word_list, num_threads=1) if word_list else [],
            pa.list_(pa.int32()),
        )

    def piece_lengths(
        self, words: pa.Array, bounds: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of each piece in normalised bytes. `bounds` delimits each word's `ids`."""
        lengths = self._lengths[ids]
        unk_positions = np.flatnonzero(ids == self._library.unk_id())
        for i in np.unique(
            np.searchsorted(bounds, unk_positions, side="right") - 1
        ).tolist():
            pieces = self._library.encode_as_pieces(words[i].as_py().decode())
            lengths[bounds[i] : bounds[i + 1]] = [
                len(text.replace(SPACE_MARK, " ").encode()) for text in pieces
            ]
        return lengths


def _collapse_spaces(state: Normalised) -> Normalised:
    is_space = state.texts.data == SPACE
    follows_space = np.append(True, is_space)
    follows_space[state.texts.bounds] = True
    return state.without(np.flatnonzero(is_space & follows_space[:-1]))


def _unescape_spaces(state: Normalised) -> Normalised:
    content = bytearray(state.texts.data)
    mark_offsets = np.array(
        [match.start() for match in re.finditer(SPACE_MARK.encode(), content)],
        dtype=np.int64,
    )
    data = np.frombuffer(content, np.uint8)
    data[mark_offsets] = SPACE
    unescaped = Normalised(Texts(data, state.texts.bounds), state.origins, state.ends)
    return unescaped.without((mark_offsets[:, None] + [1, 2]).ravel())


def _strip_trailing_spaces(state: Normalised) -> Normalised:
    starts = state.texts.bounds[:-1]
    ends = state.texts.bounds[1:]
    non_space_ends = np.append(0, np.flatnonzero(state.texts.data != SPACE) + 1)
    new_ends = np.maximum(
        non_space_ends[np.searchsorted(non_space_ends, ends, side="right") - 1], starts
    )
    source_ends = np.where(
        new_ends < ends, np.append(state.origins, 0)[new_ends], state.ends
    )
    return Normalised(state.texts, state.origins, source_ends).without(
        ranges(new_ends, ends - new_ends)
    )


def _add_leading_space(state: Normalised) -> Normalised:
    non_empty = np.diff(state.texts.bounds) > 0
    starts = state.texts.bounds[:-1][non_empty]
    texts = Texts(
        np.insert(state.texts.data, starts, SPACE),
        state.texts.bounds + lengths_to_bounds(non_empty),
    )
    return Normalised(
        texts, np.insert(state.origins, starts, state.origins[starts]), state.ends
    )


def _parse_proto_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: integers for varints, bytes otherwise."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[tag >> 3].append(value)
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_proto_fields(message).items()
    }


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
