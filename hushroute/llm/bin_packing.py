"""Best-fit decreasing bin packing within one partition, and lower bounds to check optimality."""

from __future__ import annotations

import numpy as np

_DUAL_FEASIBLE_ORDERS = range(1, 21)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the tightest-fitting bin. Return their bins and offsets."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    bin_count = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, bin_count
            bin_count += 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual-feasible function rescales items so that any set that fits in a bin still fits, so the
    rescaled total is a bound. This is the best bound among two families of Fekete and Schepers,
    "New classes of fast lower bounds for bin packing problems", and their compositions: items
    below a threshold map to zero while their complements map to a full bin, and sizes are rounded
    down to multiples of ``1 / order``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    full_bins = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(weights: np.ndarray) -> int:
        prefix_sums = np.append(0, np.cumsum(counts * weights))
        medium_item_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        return int((full_bins - (-medium_item_totals // weights[-1])).max())

    def round_sizes(order: int) -> np.ndarray:
        quotient, remainder = np.divmod(sizes * (order + 1), capacity)
        return np.where(remainder == 0, sizes * order, quotient * capacity)

    return max(
        compute_bound(sizes),
        *(compute_bound(round_sizes(order)) for order in _DUAL_FEASIBLE_ORDERS),
    )
