"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

# (left_start, right_start, length)
MatchingBlock = tuple[int, int, int]


def find_aligned_blocks(
    left: Sequence[int], right: Sequence[int]
) -> list[MatchingBlock]:
    """Return the aligned runs of equal items, in order."""
    blocks: list[MatchingBlock] = []
    for i, j in sorted(_patience_matches(left, right)):
        if blocks and (i - blocks[-1][2], j - blocks[-1][2]) == blocks[-1][:2]:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def find_shared_blocks(
    left: Sequence[int], right: Sequence[int]
) -> Iterator[MatchingBlock]:
    """Yield the blocks from ``find_aligned_blocks`` and any moved or repeated blocks between them.

    An alignment preserves order and uses each item once, so it misses moved and repeated blocks.
    Each of these is extended greedily from the first occurrence of its first item in ``right``.
    """
    first_positions = dict(zip(reversed(right), reversed(range(len(right)))))
    i = 0
    for aligned_block in [*find_aligned_blocks(left, right), None]:
        gap_end = aligned_block[0] if aligned_block else len(left)
        while i < gap_end:
            j = first_positions.get(left[i], len(right))
            length = 0
            while (
                length < min(gap_end - i, len(right) - j)
                and left[i + length] == right[j + length]
            ):
                length += 1
            if length:
                yield i, j, length
            i += max(length, 1)
        if aligned_block:
            yield aligned_block
            i += aligned_block[2]


def _patience_matches(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the index pairs matched by patience diff.

    Matches the common prefix and suffix, anchors on the longest common subsequence of unique
    items, then repeats on the gaps around the anchors.
    """
    matches = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_range
                and right_range
                and left[left_range[end]] == right[right_range[end]]
            ):
                matches.append((left_range[end], right_range[end]))
                left_range = left_range[rest]
                right_range = right_range[rest]
        if not (left_range and right_range):
            continue
        left_positions, right_positions = _unique_item_positions(
            left, left_range
        ), _unique_item_positions(right, right_range)
        anchors = _longest_increasing_subsequence(
            [
                (i, right_positions[item])
                for item, i in left_positions.items()
                if item in right_positions
            ]
        )
        if anchors:
            matches += anchors
            lower_bounds = [(left_range.start - 1, right_range.start - 1), *anchors]
            upper_bounds = [*anchors, (left_range.stop, right_range.stop)]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(lower_bounds, upper_bounds)
            ]
    return matches


def _unique_item_positions(items: Sequence[int], index_range: range) -> dict[int, int]:
    positions: dict[int, int] = {}
    for position in index_range:
        positions[items[position]] = -1 if items[position] in positions else position
    return {item: position for item, position in positions.items() if position >= 0}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
