"""Vectorised byte hashing. Hashes depend only on content, not on batch or position."""

from typing import NamedTuple

import numpy as np

from tenorline.llm import ragged

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_CACHE_BLOCK_SIZE = 1 << 15


class Minimizers(NamedTuple):
    """Selected n-grams, each with the start offsets of the first and last window to select it."""

    row: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so every output bit depends on every input bit."""
    mixed = values >> 30
    mixed ^= values
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31)):
        mixed *= np.uint64(multiplier)
        mixed ^= mixed >> shift
    return mixed


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine an ordered pair of hashes into one hash."""
    return mix(left * np.uint64(_BASE) + right)


def row_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row's bytes."""
    lengths = np.diff(offsets)
    positions = ragged.concat_ranges(np.ones_like(lengths), lengths).view(np.uint64)
    prefix_sums = np.cumulative_sum(mix(positions << 8 | data), include_initial=True)
    return np.diff(prefix_sums[offsets])


def octet_hashes(data: np.ndarray) -> np.ndarray:
    """Hash every sliding window of eight bytes. Only the high bits are well mixed."""
    if len(data) < 8:
        return np.empty(0, np.uint64)
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * np.uint64(_BASE)


def minimizers(
    data: np.ndarray, offsets: np.ndarray, gram: int, window: int
) -> Minimizers:
    """Select the ``gram`` bytes with the minimum hash in every ``window`` bytes of each row.

    Ties go to the leftmost n-gram, and identical windows select the same one regardless of
    position. Positions are relative to the start of the row.
    """
    position, hashes, first = _minimizers_across_rows(data, gram, window)
    last = np.append(first[1:], len(data) - window + 1)[: len(first)] - 1
    row = ragged.row_indices_at(offsets, position)
    row_start = offsets[row]
    first, last = np.maximum(first, row_start), np.minimum(
        last, offsets[row + 1] - window
    )
    fields = (row, position - row_start, hashes, first - row_start, last - row_start)
    return Minimizers(*(field[first <= last] for field in fields))


def _minimizers_across_rows(
    data: np.ndarray, gram: int, window: int
) -> list[np.ndarray]:
    """Compute minimizers over all of ``data``, in blocks that fit the CPU cache."""
    size = _CACHE_BLOCK_SIZE + window
    powers = np.cumprod(np.full(size, _BASE, np.uint64))
    inverses = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
    inverses *= np.uint64(_MIX_MULTIPLIERS[0])
    positions = np.arange(size, dtype=np.uint64)
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for start in range(0, len(data) - window + 1, _CACHE_BLOCK_SIZE):
        block = data[start : start + size - 1]
        prefix_sums = np.cumulative_sum(
            block * powers[: len(block)], include_initial=True
        )
        hashes = (prefix_sums[gram:] - prefix_sums[:-gram]) * inverses[
            : len(prefix_sums) - gram
        ]
        # Viewed as positive floats, the keys keep their order and compare several times faster.
        keys = (hashes >> 34 << 32 | positions[: len(hashes)]).view(np.float64)
        min_keys = _sliding_minimum(keys, window - gram + 1).view(np.int64)
        run_starts = np.flatnonzero(ragged.run_start_mask(min_keys))
        min_positions = min_keys[run_starts] & 0xFFFFFFFF
        results.append(
            (min_positions + start, hashes[min_positions], run_starts + start)
        )
    columns = [np.concatenate(column) for column in zip(*results)]
    distinct_mask = ragged.run_start_mask(columns[0])
    return [column[distinct_mask] for column in columns]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
