"""Bootstrap standard errors, confidence intervals and rank stability for route estimates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    concat,
    lit,
    percentile,
    posexplode,
    shiftrightunsigned,
    stddev,
    when,
    xxhash64,
)

from hushroute.operators.estimates import estimate_routes
from hushroute.operators.reports import NOISY_PAIR_COLUMNS, RATE_COLUMNS
from hushroute.operators.routes import ROUTE_COLUMNS, route_rank
from hushroute.session import checkpoint_table
from hushroute.settings import StopRule
from hushroute.zones import Zones

_BRANCHING_FACTOR = 4096


def resample_histogram(
    histogram: DataFrame,
    resamples: int,
    seed: int = 0,
    branching: int = _BRANCHING_FACTOR,
) -> DataFrame:
    """Resample the reports with replacement and return a histogram for each same-sized resample.

    ``resample`` is numbered from 1; 0 is the original input. Sampling individual reports is
    equivalent to one multinomial draw over the distinct pairs. The draw is distributed over a tree
    of hash buckets: each node splits its draws among about ``branching`` children, so no task has
    to load the whole histogram.
    """
    leaves = checkpoint_table(
        histogram.select(*RATE_COLUMNS, *NOISY_PAIR_COLUMNS, "reports").withColumn(
            "node", shiftrightunsigned(xxhash64(*RATE_COLUMNS, *NOISY_PAIR_COLUMNS), 1)
        )
    )
    num_buckets, num_leaves = 1, leaves.count()
    while num_buckets * branching < num_leaves:
        num_buckets *= branching
    sampled = _with_draws(leaves, num_buckets, branching, resamples, seed)
    sample_counts = concat(array("reports"), "draws")
    return sampled.select(
        *RATE_COLUMNS,
        *NOISY_PAIR_COLUMNS,
        posexplode(sample_counts).alias("resample", "reports"),
    ).where(col("reports") > 0)


def bootstrap_intervals(
    histogram: DataFrame,
    zones: Zones,
    stop: StopRule,
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each route's fitted ``theta`` with its ``std_error`` and a percentile interval."""
    fits = _fit_resamples(histogram, zones, stop, resamples, seed)
    tail = (1 - confidence) / 2
    return fits.groupBy(*ROUTE_COLUMNS).agg(
        _original_value("theta"),
        stddev(_resampled_value("theta")).alias("std_error"),
        percentile(_resampled_value("theta"), tail).alias("low"),
        percentile(_resampled_value("theta"), 1 - tail).alias("high"),
    )


def rank_stability(
    histogram: DataFrame,
    zones: Zones,
    stop: StopRule,
    k: int,
    resamples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return each route's ``theta`` and ``route_rank``, its ``mean_rank`` across resamples, and
    the fraction of resamples in which it ranks in the top ``k`` (``top_share``)."""
    fits = _fit_resamples(histogram, zones, stop, resamples, seed)
    ranked = fits.withColumn("route_rank", route_rank("theta", ["resample"]))
    return ranked.groupBy(*ROUTE_COLUMNS).agg(
        _original_value("theta"),
        _original_value("route_rank"),
        avg(_resampled_value("route_rank")).alias("mean_rank"),
        avg((_resampled_value("route_rank") <= k).cast("double")).alias("top_share"),
    )


def _fit_resamples(
    histogram: DataFrame, zones: Zones, stop: StopRule, resamples: int, seed: int
) -> DataFrame:
    resampled = resample_histogram(histogram, resamples, seed)
    return estimate_routes(resampled, zones, stop, ["resample"])


def _original_value(column: str) -> Column:
    return F.max(when(col("resample") == 0, col(column))).alias(column)


def _resampled_value(column: str) -> Column:
    return when(col("resample") > 0, col(column))


def _with_draws(
    nodes: DataFrame, num_buckets: int, branching: int, resamples: int, seed: int
) -> DataFrame:
    """Add ``draws``, each node's report count per resample, via ``num_buckets`` parent nodes."""
    children = nodes.withColumn("parent", col("node") % num_buckets)
    parents = children.groupBy(col("parent").alias("node")).agg(
        F.sum("reports").alias("reports")
    )
    if num_buckets == 1:
        parents = parents.withColumn("draws", array_repeat("reports", resamples))
    else:
        parents = _with_draws(
            parents, num_buckets // branching, branching, resamples, seed
        )
    columns = nodes.columns

    def allocate_draws(siblings: pa.Table, parent: pa.Table) -> pa.Table:
        # A fixed sort order and seed keep the draws deterministic across task retries.
        siblings = siblings.select(columns).sort_by(
            [(name, "ascending") for name in columns]
        )
        rng = np.random.default_rng([seed, num_buckets, parent["bucket"][0].as_py()])
        report_counts = siblings["reports"].to_numpy()
        draws = rng.multinomial(
            parent["draws"][0].as_py(), report_counts / report_counts.sum()
        )
        return siblings.append_column("draws", pa.array(list(draws.T)))

    schema = nodes.withColumn("draws", lit(None).cast("array<bigint>")).schema
    return (
        children.groupBy("parent")
        .cogroup(parents.select(col("node").alias("bucket"), "draws").groupBy("bucket"))
        .applyInArrow(allocate_draws, schema)
    )
