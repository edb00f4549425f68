"""Best-fit decreasing bin packing on a histogram of lengths.

Pieces of equal length are interchangeable, as are windows with equal free space. Placing them in
bulk produces exactly the same packing as placing them individually, with time and memory costs
that depend on the window capacity rather than the number of pieces.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An even assignment of ``pieces`` pieces to ``windows`` consecutive windows.

    In each window, the pieces start at offset ``filled``. Pieces are indexed from 0, longest first.
    """

    length: int
    first_piece: int
    pieces: int
    first_window: int
    windows: int
    filled: int


class OpenWindows:
    """Window ranges grouped by free space and indexed by a segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._ranges: dict[int, list[range]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits ``length``, or None if no window fits it."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def add(self, free_space: int, windows: range) -> None:
        if free_space and windows:
            self._ranges[free_space].append(windows)
            self._update(free_space)

    def take(self, free_space: int) -> range:
        windows = self._ranges[free_space].pop()
        self._update(free_space)
        return windows

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign ``histogram[length]`` pieces of each length to their best-fit windows.

    Each length splits off at most three window ranges, and a window holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths. This yields fewer than ``5 * capacity ** 1.5``
    placements, and about ``2 * capacity`` in practice.
    """
    open_windows = OpenWindows(capacity)
    n_placed = n_opened = 0
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            if free_space := open_windows.tightest(length):
                windows = open_windows.take(free_space)
            else:
                free_space = capacity
                windows = range(
                    n_opened, n_opened - (-n_remaining // (capacity // length))
                )
                n_opened = windows.stop
            # A window that receives a piece remains the best fit as long as another piece fits.
            per_window = min(free_space // length, n_remaining)
            n_used = min(len(windows), n_remaining // per_window)
            yield Placement(
                length,
                n_placed,
                n_used * per_window,
                windows.start,
                n_used,
                capacity - free_space,
            )
            open_windows.add(free_space, windows[n_used:])
            open_windows.add(free_space - per_window * length, windows[:n_used])
            n_placed += n_used * per_window
            n_remaining -= n_used * per_window
