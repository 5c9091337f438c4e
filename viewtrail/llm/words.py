"""Vectorised word tokenisation and 64-bit hashing, with words stored as offsets into a single UTF-8 buffer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewtrail.llm.batches import expand_ranges

SPACE = 0x20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Odd multipliers with well-mixed bits: the golden ratio constant and the SplitMix64 multipliers.
_STEP, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64)


def make_translation_table(separators: bytes, lower_case: bool) -> np.ndarray:
    """Build a byte translation table that maps `separators` to spaces and optionally lowercases A-Z."""
    identity = bytes(range(256))
    table = np.frombuffer(identity.lower() if lower_case else identity, np.uint8).copy()
    table[list(separators)] = SPACE
    return table


def concat_text_bytes(
    texts: pa.Array, before: str = "", after: str = " "
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each wrapped in `before` and `after`, and return (buffer, offsets). Nulls count as empty."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.string()).fill_null(""), after, ""
    )
    _, offsets, data = wrapped.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(wrapped) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def collapse_spaces(data: np.ndarray) -> np.ndarray:
    """Strip leading spaces and collapse consecutive spaces into one."""
    keep = data != SPACE
    keep[1:] |= data[:-1] != SPACE
    return data[keep]


class ByteReader:
    """Vectorised reader that loads up to eight bytes at each given buffer position as a little-endian integer."""

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._overlapping = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))

    def read(self, positions: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return self._overlapping[positions] & _LOW_BYTE_MASKS[np.minimum(widths, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each `data[start:end]` slice."""
    reader, lengths = ByteReader(data), ends - starts
    hashes = mix64(reader.read(starts, lengths) + lengths.astype(np.uint64) * _STEP)
    long_indices = np.flatnonzero(lengths > 8)
    range_indices, chunk_indices = expand_ranges(
        np.ones(len(long_indices), np.int64), (lengths[long_indices] - 1) // 8
    )
    slice_indices = long_indices[range_indices]
    tail_chunks = reader.read(
        starts[slice_indices] + 8 * chunk_indices,
        lengths[slice_indices] - 8 * chunk_indices,
    )
    np.add.at(
        hashes,
        slice_indices,
        mix64(mix64(tail_chunks) + chunk_indices.astype(np.uint64) * _STEP),
    )
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte offset `text_starts[t]` and word index `firsts[t]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: np.ndarray) -> Words:
        """Translate texts with a table from `make_translation_table`, then split them on spaces."""
        raw, text_starts = concat_text_bytes(texts)
        data = table.take(raw)
        boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each word."""
        return slice_hashes(self.data, self.starts, self.ends)


def sequence_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` consecutive words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    combined = np.full(num_ngrams, ngram_size, np.uint64)
    for offset in range(ngram_size):
        combined *= _STEP
        combined += word_hashes[offset : offset + num_ngrams]
    return mix64(combined)
