"""All-pairs Jaccard similarity search over the shingle runs in a tile of windows, at any offset.

Four optimizations keep this cheap without missing any match. A singleton (a shingle that occurs
once in its tile) cannot match, so runs that differ only in singletons or in the number of
consecutive repeats of a shingle share a pattern, which is compared against once. An inverted index
and similarity bounds prune most pairs. A run's search stops early once everything it could share
has been found. Finally, since adjacent runs overlap, a few seed runs are searched first, which
allows most of the others to be skipped.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hushroute.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
    slice_by_weight,
    sliding_reduce,
)

_PAIR_BATCH_SIZE = 1 << 17
_VERIFY_BATCH_SIZE = 2048
_NUM_EARLIEST_CANDIDATES = 3
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_POPCOUNT_TABLE = np.array([number.bit_count() for number in range(1 << 16)], np.uint8)

# Takes (run, pattern) pairs and returns a mask of those eligible to match.
_PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def mark_similar_shingles(
    windows: RaggedArray,
    tiles: np.ndarray,
    ranks: np.ndarray,
    has_duplicates: np.ndarray,
    length: int,
    percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle masks for runs that match an earlier document and any other document.

    A run is ``length`` consecutive shingles of a window, and is marked from its first common
    shingle to its last. If those two appear in reverse order in the other run, the run wraps from
    the end of one copy into the next, and only the common shingles are marked.

    Windows must be sorted by ``tiles``, then by their documents' ``ranks``. A window flagged in
    ``has_duplicates`` also represents identical windows in later documents.
    """
    runs = _CandidateRuns(windows, tiles, length, percent)
    run_ranks = ranks[runs.window]
    earliest_ranks = run_ranks[runs.example]
    in_multiple_docs = np.zeros(len(earliest_ranks), bool)
    in_multiple_docs[
        runs.kind[
            has_duplicates[runs.window] | (run_ranks != earliest_ranks[runs.kind])
        ]
    ] = True

    matches_earlier = runs.marked(
        np.flatnonzero(run_ranks > ranks[np.searchsorted(tiles, tiles)][runs.window]),
        lambda run, pattern: earliest_ranks[pattern] < run_ranks[run],
        np.zeros(len(windows.values), bool),
    )
    matches_other = runs.marked(
        np.arange(len(run_ranks)),
        lambda run, pattern: (earliest_ranks[pattern] != run_ranks[run])
        | in_multiple_docs[pattern],
        matches_earlier | np.repeat(has_duplicates, windows.lengths),
    )
    return matches_earlier, matches_other


def coverage_counts(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the ranges that cover each of ``size`` positions."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


class _CandidateRuns:
    """An index of the runs with few enough singletons to match.

    ``kind`` is each run's pattern ID, assigned in order of first appearance. ``example`` is each
    pattern's first run, which serves as its representative.
    """

    def __init__(
        self, windows: RaggedArray, tiles: np.ndarray, length: int, percent: int
    ) -> None:
        self._length, self._percent = length, percent
        window_idx = windows.owners()
        keys = tiles.astype(np.uint64)[window_idx] << np.uint64(32) | windows.values
        shingle_ids = _factorize(keys)
        frequency = np.bincount(shingle_ids)
        is_repeated = frequency[shingle_ids] > 1
        self._numbers = shingle_ids
        self._shingles = sliding_window_view(shingle_ids, length)
        self._recurs = sliding_window_view(is_repeated, length)

        starts = concat_ranges(
            windows.offsets[:-1], np.maximum(windows.lengths - length + 1, 0)
        )
        cum_repeats = lengths_to_offsets(is_repeated)
        repeat_pos = np.flatnonzero(is_repeated)
        repeat_counts = cum_repeats[starts + length] - cum_repeats[starts]
        can_match = 100 * repeat_counts >= percent * length

        self._start = starts[can_match]
        self._reach = (
            repeat_pos[cum_repeats[self._start]],
            repeat_pos[cum_repeats[self._start + length] - 1] + 1,
        )
        self.window = window_idx[self._start]
        self.kind = _factorize(
            _hash_run_patterns(shingle_ids, is_repeated, self._start, length)
        )

        self.example = np.flatnonzero(run_start_mask(np.maximum.accumulate(self.kind)))
        pattern_starts = self._start[self.example]
        sorted_pos = (
            np.sort(shingle_ids[repeat_pos].astype(np.int64) << 32 | repeat_pos)
            & 0xFFFFFFFF
        )
        # Runs containing a position start at ``min_start`` or later. Those that start before
        # ``min_new_start`` also contain an earlier occurrence of its shingle.
        min_start = np.maximum(sorted_pos - length + 1, 0)
        min_new_start = np.maximum(
            min_start,
            (np.roll(sorted_pos, 1) + 1) * ~run_start_mask(shingle_ids[sorted_pos]),
        )
        self._size = (
            length
            - coverage_counts(min_start, min_new_start, len(shingle_ids))[
                pattern_starts
            ]
        )
        self._lone = length - repeat_counts[can_match][self.example]
        bits = is_repeated.astype(np.uint64) << (shingle_ids & 63).astype(np.uint64)
        self._bitmap = sliding_reduce(np.bitwise_or, bits, length)[pattern_starts]
        self._tile_offsets = run_offsets(tiles[window_idx[pattern_starts]])
        self._tile = offsets_to_row_indices(self._tile_offsets)
        min_size = np.minimum.reduceat(self._size, self._tile_offsets[:-1])[self._tile]
        self._least_common = -np.minimum(
            percent * self._size // -100,
            percent * (self._size + min_size) // -(100 + percent),
        )

        # Representatives containing a position have consecutive pattern IDs, so postings are ID
        # ranges: first those for each shingle, then single-pattern postings for each tile.
        cum_patterns = lengths_to_offsets(
            np.bincount(pattern_starts, minlength=len(shingle_ids))
        )
        first_pattern = cum_patterns[min_new_start]
        pattern_counts = cum_patterns[sorted_pos + 1] - first_pattern
        nonempty_idx = np.flatnonzero(pattern_counts)
        self._tile_term = len(frequency)
        self._first_kind = np.append(
            first_pattern[nonempty_idx], np.arange(len(pattern_starts))
        )
        self._kind_count = np.append(
            pattern_counts[nonempty_idx], np.ones_like(pattern_starts)
        )
        posting_counts = np.bincount(
            shingle_ids[sorted_pos[nonempty_idx]], minlength=len(frequency)
        )
        self._entries = lengths_to_offsets(
            np.append(posting_counts, np.diff(self._tile_offsets))
        )
        self._hits = np.diff(lengths_to_offsets(self._kind_count)[self._entries])
        self._hits_before = lengths_to_offsets(self._hits[shingle_ids])

    def marked(
        self, runs: np.ndarray, is_eligible: _PairPredicate, mask: np.ndarray
    ) -> np.ndarray:
        """Return ``mask`` extended with the shingles of ``runs`` that match an eligible pattern."""
        if not len(runs):
            return mask
        (low, high), pattern, max_overlap = (
            self._reach,
            self.kind[runs],
            self._size - self._lone,
        )
        full_matches = runs[
            self._is_similar(max_overlap, 2 * self._size)[pattern]
            & is_eligible(runs, pattern)
        ]
        mask = mask | (
            coverage_counts(low[full_matches], high[full_matches], len(mask)) > 0
        )

        runs = self._open(runs[(max_overlap >= self._least_common)[pattern]], mask)
        start = self._start[runs]
        is_first = run_start_mask(start - np.arange(len(runs)))
        seed_runs = runs[is_first | np.roll(is_first, -1) | (start % self._length == 0)]
        mask = self._searched(seed_runs, is_eligible, mask, _NUM_EARLIEST_CANDIDATES)
        return self._searched(
            self._open(runs, mask), is_eligible, mask, len(self._first_kind)
        )

    def _open(self, runs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the runs that could still add shingles to ``mask``."""
        (low, high), cum_unmarked = self._reach, lengths_to_offsets(~mask)
        return runs[cum_unmarked[high[runs]] > cum_unmarked[low[runs]]]

    def _searched(
        self,
        runs: np.ndarray,
        is_eligible: _PairPredicate,
        mask: np.ndarray,
        max_postings: int,
    ) -> np.ndarray:
        """Extend ``mask`` with matches for ``runs`` in the first ``max_postings`` of each term."""
        if not len(runs):
            return mask
        low, high = self._reach
        match_starts, match_ends = high.copy(), low.copy()
        unmarked_pos = np.flatnonzero(~mask)
        for batch in np.array_split(
            runs, 1 + len(runs) * self._length // _PAIR_BATCH_SIZE
        ):
            queries = self._cheapest_searches(batch, unmarked_pos)
            candidate_counts = np.diff(
                lengths_to_offsets(self._hits[queries.values])[queries.offsets]
            )
            for chunk in slice_by_weight(candidate_counts, _PAIR_BATCH_SIZE):
                terms = queries.take(np.arange(chunk.start, chunk.stop))
                run, pattern = self._candidates(
                    batch[chunk], terms, max_postings, is_eligible
                )
                rank = concat_ranges(0, np.diff(run_offsets(run)))
                limit = 1
                while len(run):
                    top_pairs = np.flatnonzero(rank < limit)
                    for pairs in np.array_split(
                        top_pairs, 1 + len(top_pairs) // _VERIFY_BATCH_SIZE
                    ):
                        similar_runs, starts, ends, wrapped_pos = self._verified(
                            run[pairs], pattern[pairs]
                        )
                        mask[wrapped_pos] = True
                        np.minimum.at(match_starts, similar_runs, starts)
                        np.maximum.at(match_ends, similar_runs, ends)
                    is_pending = (rank >= limit) & (
                        (match_starts[run] > low[run]) | (match_ends[run] < high[run])
                    )
                    run = run[is_pending]
                    pattern = pattern[is_pending]
                    rank = rank[is_pending]
                    limit = 8 * limit
        matched_runs = runs[match_starts[runs] < match_ends[runs]]
        return mask | (
            coverage_counts(
                match_starts[matched_runs], match_ends[matched_runs], len(mask)
            )
            > 0
        )

    def _cheapest_searches(
        self, runs: np.ndarray, unmarked_pos: np.ndarray
    ) -> RaggedArray:
        """Select, per run, the terms with the fewest hits that retrieve all relevant patterns.

        A pattern is relevant if it could mark a new shingle. For any split of the run, it shares a
        shingle at or before the last unmarked position left of the split, or at or after the first
        one to its right. It also contains one of the run's rarest shingles (prefix filtering) and
        belongs to the same tile. Any one of these queries is therefore sufficient.
        """
        low, high = (bound[runs] for bound in self._reach)
        padded_pos = np.concatenate([[-1], unmarked_pos, [len(self._numbers)]])
        split = np.searchsorted(padded_pos, [low, (low + high) // 2, high])
        left = np.maximum(padded_pos[split - 1] + 1, low)
        right = np.minimum(padded_pos[split], high)
        cum_hits = self._hits_before
        split_hits = cum_hits[left] - cum_hits[low] + cum_hits[high] - cum_hits[right]
        best_split = split_hits.argmin(axis=0), np.arange(len(runs))
        starts = np.column_stack([low, right[best_split]])
        lengths = np.column_stack([left[best_split] - low, high - right[best_split]])

        pattern = self.kind[runs]
        shingles = self._shingles[self._start[runs]]
        sorted_by_hits = np.sort(self._hits[shingles] << 32 | shingles, axis=1)
        prefix_lengths = self._size[pattern] + 1 - self._least_common[pattern]
        is_new = np.diff(sorted_by_hits, axis=1, prepend=-1) > 0
        prefixes = sorted_by_hits[is_new][
            concat_ranges(lengths_to_offsets(self._size[pattern])[:-1], prefix_lengths)
        ]
        prefix_hits = np.add.reduceat(
            prefixes >> 32, lengths_to_offsets(prefix_lengths)[:-1]
        )
        tile_terms = self._tile_term + self._tile[pattern]
        strategy = np.argmin(
            [split_hits[best_split], prefix_hits, self._hits[tile_terms]], axis=0
        )

        lengths[strategy != 0] = 0
        term_counts = np.choose(strategy, [lengths.sum(axis=1), prefix_lengths, 1])
        term_strategy = np.repeat(strategy, term_counts)
        terms = np.repeat(tile_terms, term_counts)
        terms[term_strategy == 0] = self._numbers[
            concat_ranges(starts.ravel(), lengths.ravel())
        ]
        terms[term_strategy == 1] = (
            prefixes[np.repeat(strategy == 1, prefix_lengths)] & 0xFFFFFFFF
        )
        return RaggedArray(terms, lengths_to_offsets(term_counts))

    def _candidates(
        self,
        runs: np.ndarray,
        terms: RaggedArray,
        max_postings: int,
        is_eligible: _PairPredicate,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (run, pattern) pairs within a tile, each run's most promising first."""
        posting_starts = self._entries[terms.values]
        posting_counts = np.minimum(
            self._entries[terms.values + 1] - posting_starts, max_postings
        )
        postings = concat_ranges(posting_starts, posting_counts)
        run = np.repeat(
            np.repeat(runs[terms.owners()], posting_counts), self._kind_count[postings]
        )
        pattern = concat_ranges(self._first_kind[postings], self._kind_count[postings])
        pair_idx = np.flatnonzero(is_eligible(run, pattern))
        run, pattern = run[pair_idx], pattern[pair_idx]
        query_pattern = self.kind[run]
        # Each bit set in only one bitmap implies a shingle present in only one run.
        min_distance = _count_bits(self._bitmap[query_pattern] ^ self._bitmap[pattern])
        min_distance = min_distance + self._lone[query_pattern] + self._lone[pattern]
        total_size = self._size[query_pattern] + self._size[pattern]
        pair_idx = np.flatnonzero(
            self._is_similar((total_size - min_distance) // 2, total_size)
        )
        pair_idx = pair_idx[
            np.lexsort((pattern[pair_idx], min_distance[pair_idx], run[pair_idx]))
        ]
        pair_idx = pair_idx[run_start_mask(run[pair_idx], pattern[pair_idx])]
        return run[pair_idx], pattern[pair_idx]

    def _verified(self, run: np.ndarray, pattern: np.ndarray) -> tuple[np.ndarray, ...]:
        """Verify pairs and return the matching runs with the bounds of their common shingles.

        For runs that wrap around the other run's end, the positions of the common shingles are
        returned separately instead.
        """
        start = self._start[run]
        query = self._shingles[start]
        candidate = self._shingles[self._start[self.example[pattern]]]
        # Transpose to one pair per column so that each comparison is vectorized over long rows.
        columns = query.T.copy()
        is_common = np.zeros(query.T.shape, bool)
        for shingle in candidate.T.copy():
            is_common |= columns == shingle
        # The representative may overlap this run, but its pattern's other runs lack its singletons.
        is_common = self._recurs[start] & is_common.T
        first = is_common.argmax(axis=1)
        end = self._length - is_common[:, ::-1].argmax(axis=1)
        head, tail = (
            np.take_along_axis(query, idx[:, None], axis=1) for idx in (first, end - 1)
        )
        overlap = _count_distinct_per_row(
            np.where(is_common, query, head)
        ) * is_common.any(axis=1)
        is_match = self._is_similar(
            overlap, self._size[self.kind[run]] + self._size[pattern]
        )
        in_order = (
            np.logical_or.accumulate(candidate == head, axis=1) & (candidate == tail)
        ).any(axis=1)
        pair_idx, offset = np.nonzero(is_common & (is_match & ~in_order)[:, None])
        is_match &= in_order
        return (
            run[is_match],
            (start + first)[is_match],
            (start + end)[is_match],
            start[pair_idx] + offset,
        )

    def _is_similar(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self._percent * (total_size - overlap)


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer IDs in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def _hash_run_patterns(
    shingle_ids: np.ndarray, is_repeated: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash each run, treating all singletons as equal and collapsing consecutive duplicates."""
    is_new = run_start_mask(shingle_ids)
    hashes = mix64(
        ((shingle_ids + 1) * is_repeated)[is_new].astype(np.uint64) + GOLDEN_RATIO_64
    )
    prefix_hashes = np.append(
        np.uint64(0),
        np.cumsum(hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))),
    )
    collapsed_lengths = np.cumsum(is_new)
    first = collapsed_lengths[starts] - 1
    end = collapsed_lengths[starts + length - 1]
    inverse_powers = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO_64_INVERSE))
    return (prefix_hashes[end] - prefix_hashes[first]) * inverse_powers[first]


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows, axis=1)
    return 1 + (sorted_rows[:, 1:] != sorted_rows[:, :-1]).sum(axis=1)


def _count_bits(values: np.ndarray) -> np.ndarray:
    return sum(_POPCOUNT_TABLE.take(values.view(np.uint16)).reshape(-1, 4).T)
