"""Randomized response expressions for rows with ``p`` and ``q`` columns.

``p`` is the probability that the true zone's bit is reported as 1, and ``q`` that any other is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ln, octet_length

from hushroute.functions.bits import count_ones

ENDPOINTS_PER_REPORT = 2


def odds_ratio() -> Column:
    """Return the factor by which a set bit raises the odds that its zone is the true one."""
    p, q = col("p"), col("q")
    return p * (1 - q) / (q * (1 - p))


def report_privacy_cost() -> Column:
    """Return the effective privacy budget that one report spends on its two endpoints."""
    return ENDPOINTS_PER_REPORT * F.abs(ln(odds_ratio()))


def unset_likelihood(bits: str) -> Column:
    """Return the probability of a bit string, given a true zone whose bit was reported as 0.

    For a zone whose bit was reported as 1, multiply by ``odds_ratio()``. These two values
    give the likelihood under every zone, which avoids a per-bit product.
    """
    p, q = col("p"), col("q")
    all_zeros_prob = (1 - p) * F.pow(1 - q, octet_length(bits) - 1)
    return all_zeros_prob * F.pow(q / (1 - q), count_ones(bits))


def debiased_count(set_bit_count: Column, report_count: Column) -> Column:
    """Return an unbiased estimate of a zone's true report count from its set-bit count."""
    return (set_bit_count - report_count * col("q")) / (col("p") - col("q"))
