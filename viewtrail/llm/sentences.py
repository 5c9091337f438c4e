"""Split texts into sentences of normalised words, for classifiers that must be robust to simple obfuscation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtrail.llm.batches import expand_ranges, group_values_by_row
from viewtrail.llm.words import WHITE_SPACE, concat_text_bytes

# Maximum words per sentence; longer sentences are split into chunks.
SENTENCE_WORDS = 24
_MIN_SPELLED_OUT_LETTERS = 4
# Lead byte thresholds for two-, three- and four-byte UTF-8 characters.
_MULTIBYTE_LEADS = np.array([0xC0, 0xE0, 0xF0], np.uint8)
_LETTER, _PUNCTUATION, _FULL_STOP, _GAP, _LINE_END = range(5)
_BYTE_CLASSES = np.array(
    [
        _LETTER if code > 127 or chr(code).isalnum() else _PUNCTUATION
        for code in range(256)
    ],
    np.uint8,
)
(
    _BYTE_CLASSES[list(b".!?")],
    _BYTE_CLASSES[list(WHITE_SPACE)],
    _BYTE_CLASSES[ord("\n")],
) = (_FULL_STOP, _GAP, _LINE_END)


@dataclass(frozen=True)
class Sentences:
    """Dictionary-encoded sentences. `words` holds indices into `vocabulary`. Sentence `s` is
    `words[starts[s]:starts[s + 1]]` and belongs to text `owners[s]`."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split texts into lowercase sentences, stripping ASCII punctuation and joining s p e l l e d out words."""
        data, text_starts = concat_text_bytes(pc.utf8_lower(texts), after="\n")
        byte_classes = _BYTE_CLASSES.take(data)
        separators = np.flatnonzero(byte_classes >= _GAP)
        is_letter = byte_classes == _LETTER
        break_counts = np.cumsum(
            (byte_classes[separators] == _LINE_END)
            | (byte_classes[separators - 1] == _FULL_STOP)
        )
        ends = np.cumsum(is_letter, dtype=np.int32)[separators]
        lengths = np.diff(ends, prepend=0)

        word_indices = np.flatnonzero(lengths)
        sentence_ids = np.concatenate([[0], break_counts])[word_indices]
        letters = data[is_letter]
        first_letter_bytes = 1 + np.searchsorted(
            _MULTIBYTE_LEADS, letters[(ends - lengths)[word_indices]], "right"
        )
        is_word_end = ~_continues_spelling(
            lengths[word_indices] == first_letter_bytes, sentence_ids
        )
        word_indices = word_indices[is_word_end]
        sentence_ids = sentence_ids[is_word_end]
        offsets = np.concatenate([[0], ends[word_indices]]).astype(np.int32)
        words = pc.dictionary_encode(
            pa.StringArray.from_buffers(
                len(word_indices), pa.py_buffer(offsets), pa.py_buffer(letters)
            )
        )

        run_starts = np.flatnonzero(np.diff(sentence_ids, prepend=-1))
        run_ids, chunk_ids = expand_ranges(
            np.zeros_like(run_starts),
            -(-np.diff(run_starts, append=len(word_indices)) // SENTENCE_WORDS),
        )
        starts = run_starts[run_ids] + chunk_ids * SENTENCE_WORDS
        text_indices = (
            np.searchsorted(text_starts, separators[word_indices[starts]], "right") - 1
        )
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.append(starts, len(word_indices)),
            text_indices,
        )

    @classmethod
    def one_each(cls, texts: pa.Array) -> Sentences:
        """Parse one normalised sentence per row, as returned by `Sentences.texts`."""
        word_lists = pc.split_pattern(texts, " ")
        words = pc.dictionary_encode(word_lists.flatten())
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
            np.arange(len(texts)),
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, one scalar or vector per vocabulary word, over the words of each sentence."""
        if word_values.ndim == 1:
            return np.add.reduceat(word_values[self.words], self.starts[:-1])
        return np.stack(
            [
                word_values[word_ids].sum(axis=0)
                for word_ids in np.split(self.words, self.starts[1:-1])
            ]
        )

    def texts(self, indices: np.ndarray) -> pa.Array:
        """Return the sentences at `indices` as strings of words joined by single spaces."""
        rows, positions = expand_ranges(
            self.starts[indices], self.starts[indices + 1] - self.starts[indices]
        )
        return pc.binary_join(
            group_values_by_row(
                rows, self.vocabulary.take(self.words[positions]), len(indices)
            ),
            " ",
        )


def _continues_spelling(
    is_single_letter: np.ndarray, sentence_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the letters to merge with the next one, within sufficiently long runs of single letters."""
    joins_next = np.zeros(len(is_single_letter), bool)
    joins_next[:-1] = (
        is_single_letter[:-1]
        & is_single_letter[1:]
        & (sentence_ids[:-1] == sentence_ids[1:])
    )
    starts, ends = np.flatnonzero(np.diff(joins_next, prepend=False)).reshape(-1, 2).T
    is_short = ends - starts < _MIN_SPELLED_OUT_LETTERS - 1
    joins_next[expand_ranges(starts[is_short], (ends - starts)[is_short])[1]] = False
    return joins_next
