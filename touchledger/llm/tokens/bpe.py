"""Hugging Face `tokenizers` wrappers that run pre-tokenization and encoding as separate steps.

A model never merges across pre-tokens, so the expensive encoding step only needs to run once per distinct pre-token.
"""

import json
import re
from collections.abc import Iterable
from itertools import chain, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from touchledger.llm.arrays import SPACE, Texts, lengths_to_bounds, list_array

# Suffixes that the byte-level regex matches together with a leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}

# Byte-level vocabularies map bytes that are not printable in Latin-1 to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_BYTE_TO_UNICODE = np.array(
    [
        (
            0x100 + _NON_PRINTABLE_BYTES.index(byte)
            if byte in _NON_PRINTABLE_BYTES
            else byte
        )
        for byte in range(256)
    ],
    "<u2",
)


class JsonTokenizer:
    """Tokenizer for any JSON tokenizer file whose added tokens are plain strings. These are matched inside texts."""

    def __init__(self, content: bytes):
        self._library = Tokenizer.from_buffer(content)
        added_tokens = self._library.get_added_tokens_decoder()
        if any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        ) or (
            self._library.normalizer is not None
            and any(token.normalized for token in added_tokens.values())
        ):
            raise ValueError(
                "added tokens that depend on their surroundings or on normalisation are not supported"
            )
        self._added = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )
        self.vocabulary_size = self._library.get_vocab_size()

    def pre_tokens(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens in order, and the offsets that delimit each text's pre-tokens."""
        splits = [self._split(text) for text in texts.to_arrow().to_pylist()]
        return pa.array(chain.from_iterable(splits), pa.binary()), lengths_to_bounds(
            np.array(list(map(len, splits)))
        )

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids for each pre-token."""
        tokenize = self._library.model.tokenize
        get_id = attrgetter("id")
        ids = []
        bounds = [0]
        added_token_ids = dict(
            zip(
                self._spelt(pa.array(list(self._added), pa.binary())),
                self._added.values(),
            )
        )
        for pre_token in self._spelt(pre_tokens):
            ids += (
                [added_token_ids[pre_token]]
                if pre_token in added_token_ids
                else map(get_id, tokenize(pre_token))
            )
            bounds.append(len(ids))
        return list_array(np.array(bounds), np.array(ids, dtype=np.int32))

    def _split(self, text: bytes) -> list[bytes]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        pre_tokens = []
        for part in filter(None, self._added_pattern.split(text)):
            if part in self._added:
                pre_tokens.append(part)
                continue
            normalised = (
                part.decode()
                if normalizer is None
                else normalizer.normalize_str(part.decode())
            )
            splits = (
                [(normalised, None)]
                if pre_tokenizer is None
                else pre_tokenizer.pre_tokenize_str(normalised)
            )
            pre_tokens += [pre_token.encode() for pre_token, _ in splits]
        return pre_tokens

    @staticmethod
    def _spelt(pre_tokens: pa.Array) -> Iterable[str]:
        """Convert pre-tokens to the string representation used by the vocabulary."""
        return pre_tokens.cast(pa.string()).to_numpy(zero_copy_only=False)


class ByteLevelTokenizer(JsonTokenizer):
    """Vectorised fast path for the common case of the standard byte-level pre-tokenizer.

    A pre-token is a contraction; a run of letters, of numbers or of other symbols, with at most one leading
    space; or the remaining whitespace between these.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        self._kinds = np.full(0x110000, _UNSEEN, dtype=np.uint8)
        self._learn(np.arange(0x80))

    @staticmethod
    def fits(content: bytes) -> bool:
        config = json.loads(content)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_standard = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        return is_standard and not config.get("normalizer")

    def pre_tokens(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        char_offsets = np.flatnonzero(np.append(texts.data & 0xC0 != 0x80, True))
        lead_bytes = texts.data[char_offsets[:-1]]
        char_classes = self._kinds_of(texts.data, lead_bytes)
        added_spans = np.searchsorted(char_offsets, self._added_spans(texts))
        is_hard_boundary = np.zeros(len(char_offsets), dtype=bool)
        is_hard_boundary[np.searchsorted(char_offsets, texts.bounds)] = (
            is_hard_boundary[added_spans]
        ) = True

        is_whitespace = char_classes == _WHITE
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            lead_bytes[:-1] != SPACE
        )
        is_boundary[:-2] |= (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        apostrophes = np.flatnonzero((lead_bytes == ord("'")) & is_boundary[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[lead_bytes[matches + offset] == letter]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False

        split_offsets = char_offsets[is_boundary]
        return Texts(texts.data, split_offsets).to_arrow(), np.searchsorted(
            split_offsets, texts.bounds
        )

    def _added_spans(self, texts: Texts) -> np.ndarray:
        content = texts.data.tobytes()
        finditer = self._added_pattern.finditer
        spans = [
            match.span()
            for bounds in pairwise(texts.bounds.tolist())
            for match in finditer(content, *bounds)
        ]
        return np.array(spans, dtype=np.int64).reshape(-1, 2)

    def _kinds_of(self, data: np.ndarray, lead_bytes: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer(
            data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(np.unique(code_points[self._kinds[code_points] == _UNSEEN]))
        char_classes = self._kinds.take(lead_bytes)
        char_classes[lead_bytes >= 0x80] = self._kinds[code_points]
        return char_classes

    def _learn(self, code_points: np.ndarray) -> None:
        """Cache each code point's character class, probing the library so that its Unicode version applies."""
        split = self._library.pre_tokenizer.pre_tokenize_str
        for code_point in code_points.tolist():
            matches = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(split(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _WHITE)

    @staticmethod
    def _spelt(pre_tokens: pa.Array) -> Iterable[str]:
        words = Texts.of(pre_tokens)
        text = _BYTE_TO_UNICODE[words.data].tobytes().decode("utf-16-le")
        bounds = words.bounds.tolist()
        return map(text.__getitem__, map(slice, bounds, bounds[1:]))
