"""Utilities for ragged arrays within a task, stored as a flat NumPy array plus row offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
Intervals = tuple[np.ndarray, np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row indices of the elements at ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def merge_intervals(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Intervals:
    """Sort and merge overlapping or adjacent half-open intervals within each row."""
    starts = np.sort(row_ids << 32 | starts)
    ends = np.sort(row_ids << 32 | ends)
    has_gap = starts[1:] > ends[:-1]
    starts = np.append(starts[:1], starts[1:][has_gap])
    ends = np.append(ends[:-1][has_gap], ends[-1:])
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def contained_mask(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, merged: Intervals
) -> np.ndarray:
    """Return a mask of the intervals fully contained in one of the ``merged`` intervals."""
    merged_row_ids, merged_starts, merged_ends = merged
    merged_idx = np.searchsorted(
        merged_row_ids << 32 | merged_starts, row_ids << 32 | starts, side="right"
    )
    return (
        np.append(-1, merged_row_ids << 32 | merged_ends)[merged_idx]
        >= (row_ids << 32) + ends
    )


def coverage_mask(
    offsets: np.ndarray, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
):
    """Return a mask of the elements covered by the intervals, which must already be merged."""
    bounds = np.column_stack([starts, ends]) + offsets[row_ids, None]
    lengths = np.diff(bounds.ravel(), prepend=0, append=offsets[-1])
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def from_binary(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary or string array without nulls."""
    large_array = array.cast(pa.large_binary())
    _, offsets, data = large_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_array) + 1, large_array.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each entry holds the raw bytes of one row's values."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_lists(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array without nulls."""
    return array.flatten().to_numpy(zero_copy_only=False), list_offsets(array)


def list_offsets(array: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(array).to_numpy())


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_lists(
    rows: int, row_ids: np.ndarray, fields: dict[str, np.ndarray]
) -> pa.Array:
    """Build an array of ``rows`` struct lists from elements sorted by ``row_ids``."""
    structs = pa.record_batch(fields).to_struct_array()
    return to_lists(structs, np.searchsorted(row_ids, np.arange(rows + 1)))


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(row_indices_at(offsets, offsets[start] + max_size)))
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_text_bytes: int = 1 << 20
) -> Batches:
    """Split batches by ``text`` size to limit the memory used by per-byte arrays."""
    for batch in batches:
        for rows in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_text_bytes
        ):
            yield batch[rows]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)
