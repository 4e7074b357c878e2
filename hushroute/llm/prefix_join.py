"""Set similarity join on one bounded tile, using PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008).

A tile has one row per set: ``node``, ``size``, ``copies``, ``block``, its shared ``shingles`` and
their frequencies (``holders``) in ascending frequency order, and a flag for each prefix shingle
indicating whether it is ``owned`` by the tile. Shingles unique to one set sort first in that order
and are omitted, since they cannot contribute to any overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hushroute.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

LINK_SCHEMA = "node bigint, linked_to bigint, links bigint"

_SUFFIX_PARTS = 8


def similarity_join_tile(rows: pa.Table, percent: int) -> pa.Table:
    """Self-join one block of sets, or join two blocks, on Jaccard similarity.

    Returns one row per matched set instead of one per pair. ``links`` is the number of documents
    it matches in this tile, and ``linked_to`` is the smallest node in its connected component
    within the tile.
    """
    rows = rows.sort_by("block")
    nodes, copies, blocks = (
        rows[name].to_numpy() for name in ("node", "copies", "block")
    )
    low_block = rows["low_block"][0].as_py()
    high_block = rows["high_block"][0].as_py()
    low_block_end = int(np.searchsorted(blocks, low_block, "right"))

    tile_index = _TileIndex(rows, percent)
    link_counts = np.zeros(len(nodes), np.int64)
    component_ids = np.arange(len(nodes))
    for probe in range(1 if low_block == high_block else low_block_end, len(nodes)):
        matches = tile_index.partners(probe, min(probe, low_block_end))
        if len(matches):
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            merge_mask = np.zeros(len(nodes), bool)
            merge_mask[component_ids[matches]] = merge_mask[probe] = True
            component_ids[merge_mask[component_ids]] = probe

    min_nodes = np.full(len(nodes), nodes.max())
    np.minimum.at(min_nodes, component_ids, nodes)
    links = pa.table(
        {"node": nodes, "linked_to": min_nodes[component_ids], "links": link_counts}
    )
    return links.filter(link_counts > 0)


class _TileIndex:
    """Inverted index of set prefixes, with the sets stored as ascending ranks in one flat array."""

    def __init__(self, rows: pa.Table, percent: int) -> None:
        shingles = RaggedArray.from_arrow(rows["shingles"])
        frequencies = RaggedArray.from_arrow(rows["holders"])
        self._percent = percent
        self._sizes = rows["size"].to_numpy()
        self._owned = RaggedArray.from_arrow(rows["owned"])
        self._offsets = shingles.offsets
        self._sets = shingles.owners()

        order = np.lexsort((shingles.values, frequencies.values))
        self._ranks = np.empty(len(order), np.int64)
        self._ranks[order] = np.cumsum(run_start_mask(shingles.values[order])) - 1
        self._stride = len(order) + 1
        self._by_set = self._sets * self._stride + self._ranks
        self._in_probe = np.zeros(self._stride, bool)

        prefix_pos = concat_ranges(self._offsets[:-1], self._owned.lengths)
        self._index = prefix_pos[np.argsort(self._ranks[prefix_pos], kind="stable")]
        self._by_rank = (
            self._ranks[self._index] * self._stride + self._sets[self._index]
        )

    def partners(self, probe: int, limit: int) -> np.ndarray:
        """Return the probe's matches before ``limit`` whose first common shingle this tile owns."""
        candidates, probe_pos, candidate_pos = self._first_common_shingles(probe, limit)
        probe_size = self._sizes[probe]
        candidate_sizes = self._sizes[candidates]
        min_overlap = -(
            -self._percent * (probe_size + candidate_sizes) // (100 + self._percent)
        )

        passes_length_filter = 100 * np.minimum(
            probe_size, candidate_sizes
        ) >= self._percent * np.maximum(probe_size, candidate_sizes)
        max_overlap = np.minimum(
            self._offsets[probe + 1] - probe_pos,
            self._offsets[candidates + 1] - candidate_pos,
        )
        active_idx = np.flatnonzero(passes_length_filter & (max_overlap >= min_overlap))
        for overlap_fn in (self._suffix_bound, self._exact_overlap):
            if len(active_idx):
                overlap = overlap_fn(
                    probe,
                    candidates[active_idx],
                    probe_pos[active_idx],
                    candidate_pos[active_idx],
                )
                active_idx = active_idx[overlap >= min_overlap[active_idx]]
        return candidates[active_idx]

    def _first_common_shingles(self, probe: int, limit: int) -> tuple[np.ndarray, ...]:
        """Join on prefix shingles, returning distinct candidates and the first match positions."""
        owned = self._owned.values[
            self._owned.offsets[probe] : self._owned.offsets[probe + 1]
        ]
        start = self._offsets[probe]
        lookup_keys = (
            self._ranks[start : start + np.flatnonzero(owned)[-1] + 1] * self._stride
        )
        posting_starts, posting_ends = np.searchsorted(
            self._by_rank, [lookup_keys, lookup_keys + limit]
        )
        hits = self._index[concat_ranges(posting_starts, posting_ends - posting_starts)]

        first_hits = np.full(limit, self._stride)
        np.minimum.at(first_hits, self._sets[hits], hits)
        candidate_pos = first_hits[first_hits < self._stride]
        prefix_idx = np.searchsorted(
            lookup_keys, self._ranks[candidate_pos] * self._stride
        )
        is_owned = owned[prefix_idx]
        return (
            self._sets[candidate_pos[is_owned]],
            start + prefix_idx[is_owned],
            candidate_pos[is_owned],
        )

    def _suffix_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the probe's overlap with each candidate.

        Both suffixes are split at the same pivots, so each pair of parts overlaps by at most the
        length of the shorter one.
        """
        start, end = self._offsets[probe : probe + 2]
        probe_splits = (
            start + (end - start) * np.arange(_SUFFIX_PARTS + 1) // _SUFFIX_PARTS
        )
        pivots = np.append(self._ranks[probe_splits[:-1]], self._ranks[end - 1] + 1)
        candidate_splits = np.searchsorted(
            self._by_set, candidates[:, None] * self._stride + pivots
        )
        probe_part_sizes = np.diff(np.maximum(probe_splits, probe_pos[:, None]))
        candidate_part_sizes = np.diff(
            np.maximum(candidate_splits, candidate_pos[:, None])
        )
        return np.minimum(probe_part_sizes, candidate_part_sizes).sum(axis=1)

    def _exact_overlap(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        probe_ranks = self._ranks[probe_pos.min() : self._offsets[probe + 1]]
        suffix_lengths = self._offsets[candidates + 1] - candidate_pos
        self._in_probe[probe_ranks] = True
        is_common = self._in_probe[
            self._ranks[concat_ranges(candidate_pos, suffix_lengths)]
        ]
        self._in_probe[probe_ranks] = False
        return np.add.reduceat(
            is_common, lengths_to_offsets(suffix_lengths)[:-1], dtype=np.int64
        )
