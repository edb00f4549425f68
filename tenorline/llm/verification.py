"""Verify near-duplicate candidates without materializing a row per pair.

Candidates arrive in tiles: groups of at most a few hundred documents, with one row per member.
Two members of a tile form a pair if they differ in both ``side`` and ``component``. Pairs are
prefiltered by signature, and texts are fetched only for documents with a remaining pair.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from tenorline.llm import minhash, ragged
from tenorline.llm.minhash import SimilarityConfig
from tenorline.llm.workspace import Workspace

_PAIRS_PER_CHUNK = 1 << 18
_TEXT_BYTES_PER_CHUNK = 1 << 20


def find_verified_edges(
    work: Workspace,
    members: DataFrame,
    documents: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all similar pairs in the tiles.

    ``members`` has ``tile, doc_id, side, component, bands``. Unless ``bands`` is null, a pair is
    considered only if its first matching band is listed there, so that it is verified just once.
    ``documents`` has ``doc_id, signature, buckets, text``.
    """
    member = struct("side", "doc_id", "component", "signature", "buckets", "bands")
    prefiltered = (
        members.join(documents.drop("text"), "doc_id")
        .groupBy("tile")
        .agg(sort_array(collect_list(member)).alias("seats"))
        .mapInArrow(
            partial(_prefilter_pairs, least_matches=similarity.least_matches()),
            "tile string, doc_id long, component long, partners array<long>",
        )
    )
    # A retried task may pick different spanning edges, so materialize them before any shuffle.
    return work.table(
        prefiltered.join(documents.select("doc_id", "text"), "doc_id")
        .repartition("tile")
        .groupBy("tile")
        .agg(
            collect_list(struct("doc_id", "component", "partners", "text")).alias(
                "seats"
            )
        )
        .mapInArrow(
            partial(_verify_candidates, similarity=similarity), "a long, b long"
        )
    )


def _prefilter_pairs(
    batches: ragged.Batches, least_matches: dict[int, int]
) -> ragged.Batches:
    """Yield the members of pairs that pass the prefilter, with each pair once in ``partners``."""
    for batch in batches:
        sizes = np.diff(ragged.list_offsets(batch["seats"]))
        for tiles in (
            batch[chunk]
            for chunk in ragged.slices_by_size(sizes**2 // 2, _PAIRS_PER_CHUNK)
        ):
            members = tiles["seats"].flatten()
            tile = ragged.row_indices(ragged.list_offsets(tiles["seats"]))
            side, doc_id, component = (members.field(i).to_numpy() for i in range(3))
            left, right = _generate_candidate_pairs(tile, side)
            unconnected = component[left] != component[right]
            signatures = ragged.from_binary(members.field("signature"))[0].reshape(
                len(members), -1
            )
            left, right = minhash.prune_candidate_pairs(
                signatures, left[unconnected], right[unconnected], least_matches
            )
            if not members.field("bands").null_count:
                is_first_match = _is_first_matching_band(members, left, right)
                left = left[is_first_match]
                right = right[is_first_match]

            paired_indices = ragged.sorted_distinct(np.append(left, right))
            partner_offsets = np.append(
                np.searchsorted(left, paired_indices), len(left)
            )
            yield pa.record_batch(
                {
                    "tile": tiles["tile"].take(tile[paired_indices]),
                    "doc_id": doc_id[paired_indices],
                    "component": component[paired_indices],
                    "partners": ragged.to_lists(doc_id[right], partner_offsets),
                }
            )


def _generate_candidate_pairs(
    tile: np.ndarray, side: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each member with those on later sides of its tile. Requires ``tile, side`` order."""

    def get_run_ends(is_run_start: np.ndarray) -> np.ndarray:
        bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
        return np.repeat(bounds[1:], np.diff(bounds))

    side_end = get_run_ends(ragged.run_start_mask(tile) | ragged.run_start_mask(side))
    counts = get_run_ends(ragged.run_start_mask(tile)) - side_end
    return np.repeat(np.arange(len(tile)), counts), ragged.concat_ranges(
        side_end, counts
    )


def _is_first_matching_band(
    members: pa.StructArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    buckets = (
        ragged.from_lists(members.field("buckets"))[0]
        .reshape(len(members), -1)
        .T.copy()
    )
    bands, band_offsets = ragged.from_lists(members.field("bands"))
    band_mask = np.zeros(buckets.shape, bool)
    band_mask[bands, ragged.row_indices(band_offsets)] = True
    is_first_match = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    for keys, has_band in zip(buckets, band_mask):
        matches = keys[left[pending]] == keys[right[pending]]
        is_first_match[pending[matches]] = has_band[left[pending[matches]]]
        pending = pending[~matches]
    return is_first_match


def _verify_candidates(
    batches: ragged.Batches, similarity: SimilarityConfig
) -> ragged.Batches:
    for batch in batches:
        tiles = batch["seats"]
        text_bytes = pc.binary_length(tiles.flatten().field("text")).to_numpy()
        sizes = np.add.reduceat(text_bytes, ragged.list_offsets(tiles)[:-1])
        for chunk in ragged.slices_by_size(sizes, _TEXT_BYTES_PER_CHUNK):
            edges = np.array(
                _find_spanning_edges(tiles[chunk].flatten(), similarity), np.int64
            )
            yield pa.record_batch(list(edges.reshape(-1, 2).T), names=["a", "b"])


def _find_spanning_edges(
    members: pa.StructArray, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Find edges by exact Jaccard similarity of shingle sets, skipping already connected pairs."""
    ids, first_indices, doc_indices = np.unique(
        members.field("doc_id").to_numpy(), return_index=True, return_inverse=True
    )
    shingles = minhash.build_shingle_sets(
        members.field("text").take(first_indices), similarity.shingle_words
    )
    sizes = np.diff(shingles.offsets)
    component = members.field("component").to_numpy()[first_indices]
    partner_ids, partner_offsets = ragged.from_lists(members.field("partners"))
    partners_by_member = np.split(
        np.searchsorted(ids, partner_ids), partner_offsets[1:-1]
    )

    edges = []
    in_doc = np.zeros(len(shingles.hashes), bool)
    for doc, partners in zip(doc_indices, partners_by_member):
        partners = partners[component[partners] != component[doc]]
        if not len(partners):
            continue
        doc_shingles = shingles.codes[shingles.offsets[doc] : shingles.offsets[doc + 1]]
        in_doc[doc_shingles] = True
        hits = in_doc[
            shingles.codes[
                ragged.concat_ranges(shingles.offsets[partners], sizes[partners])
            ]
        ]
        in_doc[doc_shingles] = False
        intersection = np.add.reduceat(
            hits, ragged.lengths_to_offsets(sizes[partners])[:-1], dtype=np.int64
        )
        union = sizes[doc] + sizes[partners] - intersection
        for partner in partners[100 * intersection >= similarity.percent * union]:
            if component[partner] != component[doc]:
                component[component == component[partner]] = component[doc]
                edges.append((ids[doc], ids[partner]))
    return edges
