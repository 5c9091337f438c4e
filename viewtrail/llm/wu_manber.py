"""Vectorised Wu-Manber multi-pattern search that scans many segments of a byte buffer at once.

(Wu and Manber, "A fast algorithm for multi-pattern searching", 1994.)
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from viewtrail.llm.batches import split_by_weight, expand_ranges, counts_to_offsets
from viewtrail.llm.words import ByteReader, mix64

# A table's maximum shift is limited by its shortest pattern, so patterns are split into tables at these lengths.
_LENGTH_CLASSES = (4, 8, 16, 32)
_MAX_PREFIX_LENGTH = 64
_LANE_BYTES = 512
_COMPARISONS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class _ShiftTable:
    """Shift table and hash buckets for patterns of similar length, built from each pattern's `head`-byte prefix."""

    head: int
    block: int
    shifts: np.ndarray
    bucket_keys: np.ndarray
    bucket_patterns: np.ndarray

    @classmethod
    def build(
        cls,
        reader: ByteReader,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        prefix_length: int,
    ) -> _ShiftTable:
        block_size = min(prefix_length // 2 + 1, 8)
        max_shift = prefix_length - block_size + 1
        shifts = np.full(
            1 << min((8 * len(pattern_ids) * max_shift).bit_length(), 24),
            max_shift,
            np.uint8,
        )
        # Blocks closer to the end of the prefix are written later, so each slot keeps its minimum shift.
        for offset in range(max_shift):
            shifts[_slots(reader.read(starts + offset, block_size), shifts)] = (
                max_shift - 1 - offset
            )
        keys = _bucket_keys(reader, starts, prefix_length, block_size)
        order = np.argsort(keys)
        return cls(prefix_length, block_size, shifts, keys[order], pattern_ids[order])

    def stops(self, text_reader: ByteReader, text_length: int) -> np.ndarray:
        """Return possible match positions, where the shift is zero. Each lane scans its own segment of the text."""
        positions = np.arange(0, text_length - self.head + 1, _LANE_BYTES)
        lane_ends = np.minimum(positions + _LANE_BYTES, text_length - self.head + 1)
        hits = [positions[:0]]
        while len(positions):
            shift = self.shifts[
                _slots(
                    text_reader.read(positions + (self.head - self.block), self.block),
                    self.shifts,
                )
            ]
            hits.append(positions[shift == 0])
            positions = positions + np.maximum(shift, 1)
            is_active = positions < lane_ends
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(hits)

    def candidates(
        self, text_reader: ByteReader, text_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate matches as (positions, pattern ids), in batches of bounded size."""
        positions = self.stops(text_reader, text_length)
        keys = _bucket_keys(text_reader, positions, self.head, self.block)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        bucket_sizes = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        for batch in split_by_weight(bucket_sizes, _COMPARISONS_PER_BATCH):
            position_indices, entry_indices = expand_ranges(
                bucket_starts[batch], bucket_sizes[batch]
            )
            yield positions[batch][position_indices], self.bucket_patterns[
                entry_indices
            ]


def _slots(blocks: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    return (mix64(blocks) & np.uint64(len(shifts) - 1)).view(np.int64)


def _bucket_keys(
    reader: ByteReader, starts: np.ndarray, prefix_length: int, block_size: int
) -> np.ndarray:
    """Hash each prefix's last block and add its first block, so that common endings do not create large buckets."""
    return mix64(
        reader.read(starts + (prefix_length - block_size), block_size)
    ) + reader.read(starts, block_size)


class PatternSet:
    """A set of non-empty byte patterns, indexed for searching."""

    def __init__(self, patterns: Sequence[bytes]) -> None:
        self._data = np.frombuffer(b"".join(patterns), np.uint8)
        self._lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self._starts = counts_to_offsets(self._lengths)[:-1]
        reader = ByteReader(self._data)
        length_classes = np.searchsorted(_LENGTH_CLASSES, self._lengths, "right")
        self._tables = [
            _ShiftTable.build(
                reader,
                ids,
                self._starts[ids],
                min(int(self._lengths[ids].min()), _MAX_PREFIX_LENGTH),
            )
            for ids in (
                np.flatnonzero(length_classes == length_class)
                for length_class in np.unique(length_classes)
            )
        ]

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (positions, pattern ids) for all matches, including overlapping ones, in no particular order."""
        text_reader = ByteReader(data)
        pattern_reader = ByteReader(self._data)
        matches = [np.empty((2, 0), np.int64)]
        for table in self._tables:
            for positions, pattern_ids in table.candidates(text_reader, len(data)):
                in_bounds = positions + self._lengths[pattern_ids] <= len(data)
                matches.extend(
                    self._confirm(
                        text_reader,
                        pattern_reader,
                        np.stack([positions, pattern_ids])[:, in_bounds],
                    )
                )
        positions, pattern_ids = np.concatenate(matches, axis=1)
        return positions, pattern_ids

    def _confirm(
        self,
        text_reader: ByteReader,
        pattern_reader: ByteReader,
        candidates: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Compare candidates with their patterns, eight bytes at a time, and yield the full matches."""
        offset = 0
        while candidates.size:
            positions, pattern_ids = candidates
            remaining = self._lengths[pattern_ids] - offset
            is_equal = text_reader.read(
                positions + offset, remaining
            ) == pattern_reader.read(self._starts[pattern_ids] + offset, remaining)
            yield candidates[:, is_equal & (remaining <= 8)]
            candidates = candidates[:, is_equal & (remaining > 8)]
            offset = offset + 8
