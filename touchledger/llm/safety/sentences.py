"""Sentence segmentation and word normalization that undoes simple obfuscation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchledger.llm.arrays import Texts, lengths_to_bounds

# Longer word sequences without a terminator are split into multiple sentences.
MAX_SENTENCE_WORDS = 24
# Minimum number of consecutive single letters to merge into one spelled-out word.
MIN_SPELLED_OUT_LETTERS = 4

_LETTER = np.array([byte >= 0x80 or chr(byte).islower() for byte in range(256)])
_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))


@dataclass(frozen=True)
class Sentences:
    """Tokenized texts. Sentence `i` starts at `words[word_bounds[i]]`, and text `j` starts at sentence `bounds[j]`."""

    words: pa.Array
    word_bounds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Sentences":
        """Split valid UTF-8 texts into sentences. Words are lowercased and stripped of ASCII digits and punctuation,
        so `I.D.I.O.T`, `id*iot` and `i d i o t` all normalize to `idiot`. Runs of the same ASCII letter are capped
        at two. A sentence ends at terminal punctuation or a line break.
        """
        texts = Texts.of(pc.utf8_lower(texts.to_arrow().view(pa.string())))
        tokens = texts.words()
        letter_mask = _LETTER.take(texts.data)
        data = texts.data
        letter_mask[2:] &= (
            (data[2:] != data[1:-1]) | (data[2:] != data[:-2]) | (data[2:] >= 0x80)
        )
        letter_offsets = lengths_to_bounds(letter_mask)[
            np.append(tokens.starts, len(letter_mask))
        ]
        lengths = np.diff(letter_offsets)

        is_text_start = np.zeros(len(lengths) + 1, dtype=bool)
        is_text_start[tokens.bounds] = True
        is_word_start = (lengths > 0) & ~_continues_spelled_out_word(
            lengths == 1, is_text_start[:-1]
        )
        word_offsets = lengths_to_bounds(is_word_start)
        after_terminator = (
            np.flatnonzero(_SENTENCE_TERMINATOR[texts.data[tokens.ends - 1]]) + 1
        )
        after_newline = np.searchsorted(
            tokens.starts, np.flatnonzero(texts.data == ord("\n"))
        )
        breaks = np.unique(
            word_offsets[
                np.concatenate([tokens.bounds, after_terminator, after_newline])
            ]
        )
        positions = np.arange(breaks[-1]) - np.repeat(breaks[:-1], np.diff(breaks))
        word_bounds = np.append(
            np.flatnonzero(positions % MAX_SENTENCE_WORDS == 0), breaks[-1]
        )

        words = Texts(
            texts.data[letter_mask], letter_offsets[np.append(is_word_start, True)]
        ).to_arrow()
        return cls(
            words,
            word_bounds,
            np.searchsorted(word_bounds, word_offsets[tokens.bounds]),
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, self.word_bounds[:-1])


def _continues_spelled_out_word(
    is_single_letter: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    continues_run = is_single_letter & np.roll(is_single_letter, 1) & ~is_text_start
    run_ids = np.cumsum(~continues_run)
    return continues_run & (np.bincount(run_ids)[run_ids] >= MIN_SPELLED_OUT_LETTERS)
