"""A Roaring-style bitmap of positions with rank and select queries.

Positions are grouped by their high bits into chunks of 65,536. Each chunk stores its low bits in
the smallest of three containers: a sorted array for sparse data, a bitmap for dense data, or
run-length encoding for contiguous data. See Lemire et al., "Consistently faster and smaller
compressed bitmaps with Roaring". All operations are vectorized over an array of queries.
"""

from collections.abc import Iterator

import numpy as np

from tenorline.llm import ragged

CHUNK_BITS = 16
CHUNK = 1 << CHUNK_BITS

# Lookup table of the set-bit positions in each byte value, least significant first.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_BIT = np.argsort(1 - _BITS, axis=1, kind="stable")


class ArrayContainer:
    """Sorted array container using two bytes per member."""

    def __init__(self, mask: np.ndarray):
        self._members = np.flatnonzero(mask).astype(np.uint16)

    def rank(self, low_bits: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._members, low_bits)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self._members[ranks].astype(np.int64)


class BitmapContainer:
    """Bitmap container using one bit per position in the chunk."""

    def __init__(self, mask: np.ndarray):
        self._octets = np.packbits(
            np.pad(mask, (0, CHUNK - len(mask))), bitorder="little"
        )

    def rank(self, low_bits: np.ndarray) -> np.ndarray:
        preceding_bits = self._octets[low_bits >> 3] & (1 << (low_bits & 7)) - 1
        return self._members_before()[low_bits >> 3] + np.bitwise_count(preceding_bits)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        rank_offsets = self._members_before()
        byte_idx = ragged.row_indices_at(rank_offsets, ranks)
        return (
            8 * byte_idx
            + _NTH_BIT[self._octets[byte_idx], ranks - rank_offsets[byte_idx]]
        )

    def _members_before(self) -> np.ndarray:
        return ragged.lengths_to_offsets(np.bitwise_count(self._octets))


class RunContainer:
    """Run container using four bytes per run to store its first and last position."""

    def __init__(self, mask: np.ndarray):
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        self._runs = np.stack([boundaries[::2], boundaries[1::2] - 1]).astype(np.uint16)

    def rank(self, low_bits: np.ndarray) -> np.ndarray:
        starts, lengths = self._firsts_and_lengths()
        run_idx = np.maximum(ragged.row_indices_at(starts, low_bits), 0)
        return ragged.lengths_to_offsets(lengths)[run_idx] + np.clip(
            low_bits - starts[run_idx], 0, lengths[run_idx]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        starts, lengths = self._firsts_and_lengths()
        rank_offsets = ragged.lengths_to_offsets(lengths)
        run_idx = ragged.row_indices_at(rank_offsets, ranks)
        return starts[run_idx] + ranks - rank_offsets[run_idx]

    def _firsts_and_lengths(self) -> tuple[np.ndarray, np.ndarray]:
        starts, inclusive_ends = self._runs.astype(np.int64)
        return starts, inclusive_ends - starts + 1


Container = ArrayContainer | BitmapContainer | RunContainer


class PositionSet:
    """Compressed set of the positions where ``mask`` is true. Empty chunks have no container."""

    def __init__(self, mask: np.ndarray):
        chunks = [mask[start : start + CHUNK] for start in range(0, len(mask), CHUNK)]
        cardinalities = np.array(
            [np.count_nonzero(chunk) for chunk in chunks], np.int64
        )
        self._keys = np.flatnonzero(cardinalities)
        self._members_before = ragged.lengths_to_offsets(cardinalities[self._keys])
        self.containers = [
            _smallest_container(chunks[key], cardinalities[key]) for key in self._keys
        ]

    def __len__(self) -> int:
        return int(self._members_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of members strictly less than each position."""
        keys = positions >> CHUNK_BITS
        container_ids = np.searchsorted(self._keys, keys)
        ranks = self._members_before[container_ids]
        has_container = np.append(self._keys, -1)[container_ids] == keys
        for container_id, query_idx in _group_by_container(
            container_ids, np.flatnonzero(has_container)
        ):
            ranks[query_idx] += self.containers[container_id].rank(
                positions[query_idx] & CHUNK - 1
            )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each 0-based rank."""
        if len(ranks) and not 0 <= ranks.min() <= ranks.max() < len(self):
            raise IndexError(f"Ranks must be below {len(self)}")
        container_ids = ragged.row_indices_at(self._members_before, ranks)
        positions = self._keys[container_ids] << CHUNK_BITS
        for container_id, query_idx in _group_by_container(
            container_ids, np.arange(len(ranks))
        ):
            local_ranks = ranks[query_idx] - self._members_before[container_id]
            positions[query_idx] += self.containers[container_id].select(local_ranks)
        return positions


def _smallest_container(mask: np.ndarray, cardinality: int) -> Container:
    n_runs = int(mask[0]) + np.count_nonzero(mask[1:] > mask[:-1])
    sizes = {
        ArrayContainer: 2 * cardinality,
        BitmapContainer: CHUNK // 8,
        RunContainer: 4 * n_runs,
    }
    return min(sizes, key=sizes.get)(mask)


def _group_by_container(
    container_ids: np.ndarray, query_idx: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group ``query_idx`` by container, returning pairs of container ID and query indices."""
    query_idx = query_idx[np.argsort(container_ids[query_idx], kind="stable")]
    group_starts = np.flatnonzero(ragged.run_start_mask(container_ids[query_idx]))
    return zip(
        container_ids[query_idx[group_starts]], np.split(query_idx, group_starts[1:])
    )
