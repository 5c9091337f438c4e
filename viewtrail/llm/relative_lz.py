"""Relative Lempel-Ziv parsing of one reference block against its own suffix array.

(Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes", 2010.)
"""

from __future__ import annotations

import numpy as np

from viewtrail.llm.batches import range_coverage_mask, expand_ranges, counts_to_offsets


class ReferenceBlock:
    """Concatenated passages of word ids, each terminated by a unique sentinel so that matches cannot span passages."""

    def __init__(
        self, word_ids: np.ndarray, lengths: np.ndarray, is_duplicated: np.ndarray
    ) -> None:
        """`is_duplicated` marks passages that represent several identical copies and therefore match in full."""
        self.starts = counts_to_offsets(lengths + 1)[:-1]
        self.ends = self.starts + lengths
        symbols = np.arange(self.ends[-1] + 1) + (int(word_ids.max()) + 1)
        symbols[expand_ranges(self.starts, lengths)[1]] = word_ids
        self.longest = _longest_matches(symbols)
        passage_indices, positions = expand_ranges(
            self.starts[is_duplicated], lengths[is_duplicated]
        )
        self.longest[positions] = self.ends[is_duplicated][passage_indices] - positions

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (starts, ends) of all greedy factors, each the longest match elsewhere or a single literal word."""
        positions = self.starts
        ends = self.ends
        factor_spans = []
        while len(positions):
            next_positions = positions + np.maximum(self.longest[positions], 1)
            factor_spans.append(np.stack([positions, next_positions]))
            positions = next_positions[next_positions < ends]
            ends = ends[next_positions < ends]
        starts, ends = np.concatenate(factor_spans, axis=1)
        return starts, ends

    def duplicate_spans(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (passage, start, end) arrays for the spans covered by repeats of at least `min_length` words.

        Greedy parsing may split a repeat into two short factors, so windows crossing each boundary are also checked.
        """
        starts, ends = self.factors()
        lookback_starts = np.maximum(ends - min_length, starts) + 1
        starts = np.concatenate(
            [starts, expand_ranges(lookback_starts, ends - lookback_starts)[1]]
        )
        starts = starts[self.longest[starts] >= min_length]
        is_covered = range_coverage_mask(
            starts, starts + self.longest[starts], len(self.longest)
        )
        boundaries = np.flatnonzero(np.diff(is_covered, prepend=False))
        passages = np.searchsorted(self.starts, boundaries[::2], "right") - 1
        return (
            passages,
            boundaries[::2] - self.starts[passages],
            boundaries[1::2] - self.starts[passages],
        )


def _longest_matches(symbols: np.ndarray) -> np.ndarray:
    """Return the length of each position's longest match with any other position. The last symbol must be unique.

    Builds the suffix array by prefix doubling. A suffix's longest match is its longest common prefix (LCP) with an
    adjacent suffix in that array, computed from the ranks at each doubling level.
    """
    size = len(symbols)
    levels = [symbols]
    n_distinct = 0
    while n_distinct < size:
        shift = 1 << (len(levels) - 1)
        rank_pairs = levels[-1].astype(np.int64) << 32
        rank_pairs[:-shift] += levels[-1][shift:]
        unique_pairs, ranks = np.unique(rank_pairs, return_inverse=True)
        levels.append(ranks.astype(np.int32))
        n_distinct = len(unique_pairs)
    ranks = levels.pop()
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks] = np.arange(size)

    padded_lcp = np.zeros(size + 1, np.int64)
    lcp = padded_lcp[1:-1]
    for level, level_ranks in reversed(list(enumerate(levels))):
        lcp += (
            level_ranks[suffix_array[:-1] + lcp] == level_ranks[suffix_array[1:] + lcp]
        ) * (1 << level)
    return np.maximum(padded_lcp[:-1], padded_lcp[1:])[ranks]
