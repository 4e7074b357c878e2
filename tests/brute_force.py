"""Brute-force reference for expectation-maximisation, with one likelihood per row and route."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import product

import numpy as np

STUDY_RATES = (0.5, 1 / math.e)


def string_likelihoods(bits: str, p: float, q: float) -> np.ndarray:
    """Return the bit string's likelihood given each zone, as a product of per-bit probabilities."""
    rates = np.where(np.eye(len(bits)), p, q)
    return np.where([bit == "1" for bit in bits], rates, 1 - rates).prod(axis=1)


def likelihood_matrix(reports: Iterable[Sequence]) -> np.ndarray:
    """Return one row per ``(start, end[, p, q])`` report and one column per route, start-major."""
    rows = []
    for start, end, *rates in reports:
        p, q = rates or STUDY_RATES
        rows.append(
            np.kron(string_likelihoods(start, p, q), string_likelihoods(end, p, q))
        )
    return np.array(rows)


def iterate(
    likelihoods: np.ndarray,
    steps: int = 100,
    start: np.ndarray | None = None,
    stops: Callable[[float], bool] = lambda max_delta: False,
    frequencies: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Run EM and return the initial weights followed by the weights after each iteration."""
    num_routes = likelihoods.shape[1]
    history = [np.full(num_routes, 1 / num_routes) if start is None else start]
    for _ in range(steps):
        joint = likelihoods * history[-1]
        posteriors = joint / joint.sum(axis=1, keepdims=True)
        history.append(np.average(posteriors, axis=0, weights=frequencies))
        if stops(np.abs(history[-1] - history[-2]).max()):
            break
    return history


def fit_on_expected_reports(true_weights: np.ndarray, p: float, q: float) -> np.ndarray:
    """Run 100 EM iterations on all 1,024 five-zone noisy pairs, weighted by expected frequency."""
    bit_strings = ["".join(bits) for bits in product("01", repeat=5)]
    likelihoods = likelihood_matrix(
        (a, b, p, q) for a, b in product(bit_strings, bit_strings)
    )
    return iterate(likelihoods, frequencies=likelihoods @ true_weights)[-1]


def all_routes(codes: Sequence[str]) -> list[tuple[str, str]]:
    return list(product(codes, codes))


def one_hot_masks(width: int) -> list[str]:
    return [format(1 << shift, f"0{width}b") for shift in reversed(range(width))]


def shares(labels: Iterable[tuple], codes: Sequence[str]) -> np.ndarray:
    """Return each route's share of the labels with known zones, or all zeros if there are none."""
    label_counts = Counter(labels)
    counts = np.array([label_counts[route] for route in all_routes(codes)], float)
    return counts / max(counts.sum(), 1)


def get_top_route_indexes(
    weights: np.ndarray, codes: Sequence[str], k: int = 10
) -> list[int]:
    """Return the indexes of the top ``k`` routes by weight, breaking ties by ascending code."""
    routes = all_routes(codes)
    return sorted(range(len(routes)), key=lambda i: (-round(weights[i], 9), routes[i]))[
        :k
    ]


def total_variation(first: np.ndarray, second: np.ndarray) -> float:
    return float(np.abs(first - second).sum() / 2)
