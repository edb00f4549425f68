"""Shingle sets, MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tenorline.llm import hashing, ragged, words

BATCH_HASHES = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. For a pair exactly at the threshold, the probabilities
    of sharing no LSH band and of being pruned are each at most ``miss_probability``. More similar
    pairs are much less likely to be missed.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 6

    @property
    def bands(self) -> int:
        band_mismatch_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_mismatch_prob))
            if band_mismatch_prob
            else 1
        )

    def least_matches(self) -> dict[int, int]:
        """Map the number of hashes compared to the minimum matches required to avoid pruning.

        With a uniform prior, the posterior probability that the similarity reaches threshold t
        after m matches in n hashes equals the probability of at most m successes in n + 1 trials
        with success rate t. A pair is pruned when this falls below a bound, chosen so that the miss
        probability holds across all batches combined.
        """
        threshold = self.percent / 100
        num_hashes = self.bands * self.band_rows
        batch_ends = [*range(BATCH_HASHES, num_hashes, BATCH_HASHES), num_hashes]
        if threshold == 1:
            return {n: n for n in batch_ends}
        bound = self.miss_probability * (1 - threshold) / len(batch_ends)
        return {
            n: sum(p < bound for p in accumulate(_binomial_pmf(n + 1, threshold)))
            for n in batch_ends
        }


class ShingleSets(NamedTuple):
    """Distinct, collision-free shingle codes per text, split by ``offsets``, and their hashes."""

    codes: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Build the set of distinct shingles for each text.

    A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
    """
    word_codes, offsets, vocabulary = words.split_words(*ragged.from_binary(texts))
    pad_code = len(vocabulary)
    word_hashes = np.append(
        hashing.row_hashes(*ragged.from_binary(vocabulary)), np.uint64(0)
    )
    lengths = np.diff(offsets)
    counts = np.minimum(lengths, np.maximum(lengths - shingle_words + 1, 1))
    # Pad each text so that shingles do not cross document boundaries.
    pad_length = shingle_words - 1
    padded = np.insert(word_codes, np.repeat(offsets[1:], pad_length), pad_code)
    shingle_starts = ragged.concat_ranges(
        offsets[:-1] + pad_length * np.arange(len(counts)), counts
    )
    columns = [
        padded[position:].take(shingle_starts) for position in range(shingle_words)
    ]
    codes, hashes = _encode_shingles(columns, word_hashes)

    text_shingle_keys = ragged.sorted_distinct(
        np.repeat(np.arange(len(counts)) << 32, counts) | codes
    )
    set_offsets = np.searchsorted(text_shingle_keys, np.arange(len(offsets)) << 32)
    return ShingleSets(text_shingle_keys & 0xFFFFFFFF, set_offsets, hashes)


def _encode_shingles(
    columns: list[np.ndarray], word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a code per shingle and a hash per code, given one word code column per position.

    A single sort by hash groups identical shingles. Adjacent shingles are then compared word by
    word, and a hash collision triggers a fallback to sorting by word codes.
    """
    hashes = reduce(hashing.combine, map(word_hashes.take, columns))
    index_bits = len(hashes).bit_length()
    keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order, is_group_start = (keys & (1 << index_bits) - 1).view(
        np.int64
    ), ragged.run_start_mask(keys >> index_bits)
    duplicate_positions = np.flatnonzero(~is_group_start)
    current_indices = order[duplicate_positions]
    prev_indices = order[duplicate_positions - 1]
    if any(
        (column[current_indices] != column[prev_indices]).any() for column in columns
    ):
        order = np.lexsort(columns)
        is_group_start = np.logical_or.reduce(
            [ragged.run_start_mask(column[order]) for column in columns]
        )
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(is_group_start) - 1
    return codes, hashes[order[is_group_start]]


def compute_sketches(
    shingle_sets: ShingleSets, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each set's MinHash signature and LSH band keys. Both are undefined for empty sets.

    Signatures store one byte per MinHash value. Byte collisions only delay pruning.
    """
    num_hashes = similarity.bands * similarity.band_rows
    seeds = hashing.mix(np.arange(1, num_hashes + 1, dtype=np.uint64))
    shingle_hashes = (shingle_sets.hashes >> 32).astype(np.uint32)[
        shingle_sets.codes
    ] | 1
    nonempty_indices = np.flatnonzero(np.diff(shingle_sets.offsets))
    starts = shingle_sets.offsets[nonempty_indices]
    permuted = np.empty_like(shingle_hashes)
    min_hashes = np.zeros((num_hashes, len(shingle_sets.offsets) - 1), np.uint64)
    for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
        row[nonempty_indices] = np.minimum.reduceat(
            np.multiply(shingle_hashes, multiplier, out=permuted), starts
        )
    mixed_hashes = hashing.mix(min_hashes.T + seeds)
    band_keys = mixed_hashes.reshape(-1, similarity.bands, similarity.band_rows).sum(
        axis=2
    )
    return mixed_hashes.astype(np.uint8), band_keys.view(np.int64)


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    least_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures one batch of hashes at a time, dropping pairs with too few matches."""
    matches = np.zeros(len(left), np.int64)
    batch_start = 0
    for batch_end, min_matches in least_matches.items():
        batch = np.ascontiguousarray(signatures[:, batch_start:batch_end])
        matches += np.count_nonzero(
            batch.take(left, axis=0) == batch.take(right, axis=0), axis=1
        )
        keep_mask = matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
        batch_start = batch_end
    return left, right


def _binomial_pmf(n: int, p: float) -> list[float]:
    def log_pmf(m: int) -> float:
        return math.log(math.comb(n, m)) + m * math.log(p) + (n - m) * math.log1p(-p)

    return [math.exp(log_pmf(m)) for m in range(n + 1)]
