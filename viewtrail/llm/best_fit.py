"""Best-fit decreasing bin packing over a histogram of lengths.

Items of equal length are interchangeable, as are windows with equal free space. Placing them in bulk gives exactly
the same packing as the item-by-item algorithm, in a number of steps that depends on the window size rather than
the number of items. (Ding et al., "Fewer truncations improve language modeling", 2024.)
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of the items of one `length` with ranks in [`first_rank`, `end_rank`) to consecutive windows
    starting at `first_window`. Each window already holds `used` tokens and receives `per_window` items.
    """

    length: int
    first_rank: int
    end_rank: int
    per_window: int
    first_window: int
    used: int


class _OpenWindows:
    """Ranges of open windows indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space among the windows that fit `length`, or None if none do."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def add(self, free_space: int, windows: range) -> None:
        if free_space and windows:
            self._runs[free_space].append(windows)
            self._refresh(free_space)

    def take(self, free_space: int) -> range:
        windows = self._runs[free_space].pop()
        self._refresh(free_space)
        return windows

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Pack `counts[length]` items of each length, longest first, each into the fullest window that fits it."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Only lengths from 1 to {capacity} fit a window")
    open_windows = _OpenWindows(capacity)
    num_opened = 0
    for length, count in sorted(counts.items(), reverse=True):
        placed = 0
        while placed < count:
            best_fit_space = open_windows.tightest(length)
            free_space = best_fit_space or capacity
            # Adding an item makes a window an even better fit, so fill it before moving to the next.
            per_window = min(free_space // length, count - placed)
            num_needed = (count - placed) // per_window
            if best_fit_space:
                windows = open_windows.take(free_space)
            else:
                windows = range(num_opened, num_opened + num_needed)
                num_opened = num_opened + num_needed
            filled = windows[:num_needed]
            open_windows.add(free_space, windows[num_needed:])
            open_windows.add(free_space - per_window * length, filled)
            yield Placement(
                length,
                placed,
                placed + per_window * len(filled),
                per_window,
                filled.start,
                capacity - free_space,
            )
            placed += per_window * len(filled)
