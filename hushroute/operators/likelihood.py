"""Compute the likelihood of each noisy report under each candidate zone or route.

Candidates are generated by exploding each report according to its width, so no join or shuffle
is needed after the expansion. All inputs must have ``p`` and ``q`` columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lit,
    ln,
    octet_length,
    sequence,
    transform,
    when,
)

from hushroute.functions.bits import is_set, one_hot
from hushroute.functions.response import odds_ratio, unset_likelihood
from hushroute.operators.reports import (
    NOISY_PAIR_COLUMNS,
    SIDES,
    get_distinct_noisy_pairs,
    with_mechanism,
)
from hushroute.session import repartition_evenly
from hushroute.settings import Mechanism

LIKELIHOOD_COLUMNS = ("noise_start", "origin_start", "noise_end", "origin_end", "prob")


def endpoint_likelihoods(
    endpoints: DataFrame,
    bits: str = "bits",
    position_col: str = "zone_pos",
    name: str = "likelihood",
) -> DataFrame:
    """Return one row per bit string and zone position, with the likelihood given that zone."""
    return _explode_zone_likelihoods(
        _with_likelihood_factors(endpoints, bits), bits, position_col, name
    )


def expand_reports(pairs: DataFrame, width: int) -> DataFrame:
    """Return one row per noisy pair and candidate route, with a likelihood for each endpoint."""
    pairs = _with_likelihood_factors(pairs, *NOISY_PAIR_COLUMNS)
    for side in SIDES:
        pairs = _explode_zone_likelihoods(
            pairs, f"noise_{side}", "_position", f"{side}_likelihood"
        )
        pairs = pairs.withColumn(f"origin_{side}", one_hot(col("_position"), width))
    return pairs.drop("_position")


def route_likelihoods(expanded: DataFrame) -> DataFrame:
    """Add ``prob``, the pair's likelihood given the route. Endpoint noise is independent."""
    return expanded.withColumn("prob", col("start_likelihood") * col("end_likelihood"))


def likelihood_table(reports: DataFrame, width: int, mechanism: Mechanism) -> DataFrame:
    """Compute the likelihood of each distinct pair in valid reports under each candidate route."""
    pairs = with_mechanism(
        repartition_evenly(get_distinct_noisy_pairs(reports)), mechanism
    )
    likelihoods = route_likelihoods(expand_reports(pairs, width)).select(
        *LIKELIHOOD_COLUMNS
    )
    # The strings are never null; fillna marks them non-nullable so Spark stores no null flags.
    return likelihoods.fillna("")


def summarize_likelihoods(likelihoods: DataFrame) -> DataFrame:
    """Return the row count, likelihood sum and log-likelihood sum for each candidate route."""
    return likelihoods.groupBy("origin_start", "origin_end").agg(
        count("*").alias("pairs"),
        F.sum("prob").alias("prob_sum"),
        F.sum(ln("prob")).alias("log_prob_sum"),
    )


def _bit_positions(bits: str) -> Column:
    return sequence(lit(1), octet_length(bits))


def _with_likelihood_factors(rows: DataFrame, *bit_cols: str) -> DataFrame:
    """Precompute factors once per bit string, so exploded rows need only a lookup and a multiply."""
    factors = {}
    for bits in bit_cols:
        factors[f"_{bits}_if_unset"] = unset_likelihood(bits)
        factors[f"_{bits}_set"] = transform(_bit_positions(bits), partial(is_set, bits))
    return rows.withColumns(factors)


def _explode_zone_likelihoods(
    rows: DataFrame, bits: str, position_col: str, name: str
) -> DataFrame:
    """Explode a bit string's factors into one row per zone position, with its likelihood."""
    if_unset_col = f"_{bits}_if_unset"
    set_bits_col = f"_{bits}_set"
    odds = when(get(set_bits_col, col(position_col) - 1), odds_ratio()).otherwise(1)
    return (
        rows.withColumn(position_col, explode(_bit_positions(bits)))
        .withColumn(name, col(if_unset_col) * odds)
        .drop(if_unset_col, set_bits_col)
    )
