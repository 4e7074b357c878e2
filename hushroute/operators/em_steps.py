"""Expectation-maximisation as joins and aggregations over an explicit likelihood table.

These steps work with any stored likelihoods and expose the posteriors. They process
``width ** 2`` rows per noisy pair, so prefer ``em_fit`` when only the final weights are needed.
Weight tables have ``origin_start``, ``origin_end`` and ``theta``, with one row per route, so their
size depends only on the number of zones.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, try_divide

from hushroute.functions.bits import one_hot
from hushroute.operators.reports import NOISY_PAIR_COLUMNS
from hushroute.operators.routes import ONE_HOT_ROUTE_COLUMNS, share_of_total
from hushroute.session import cached, checkpoint_table, task_count
from hushroute.settings import StopRule

log = logging.getLogger(__name__)


def candidate_routes(spark: SparkSession, width: int) -> DataFrame:
    """Generate all ``width ** 2`` routes as pairs of one-hot masks."""
    route_id = col("id")
    return spark.range(width**2, numPartitions=1).select(
        one_hot(floor(route_id / width).cast("int") + 1, width).alias("origin_start"),
        one_hot((route_id % width).cast("int") + 1, width).alias("origin_end"),
    )


def uniform_prior(allowed_routes: DataFrame, width: int) -> DataFrame:
    """Initialise every allowed route's weight to ``1 / width ** 2``.

    If routes are missing, the weights sum to less than 1; the first E-step normalises this away.
    """
    return allowed_routes.select(
        *ONE_HOT_ROUTE_COLUMNS, lit(1 / width**2).alias("theta")
    )


def em_expectation_step(likelihoods: DataFrame, weights: DataFrame) -> DataFrame:
    """E-step: compute the ``posterior`` of each weighted route given each noisy pair."""
    joined = likelihoods.join(broadcast(weights), list(ONE_HOT_ROUTE_COLUMNS))
    joint_prob = col("theta") * col("prob")
    posterior = try_divide(
        joint_prob, F.sum(joint_prob).over(Window.partitionBy(*NOISY_PAIR_COLUMNS))
    )
    return joined.withColumn("posterior", posterior).drop("theta", "prob")


def em_maximization_step(histogram: DataFrame, posteriors: DataFrame) -> DataFrame:
    """M-step: update each route's weight to its mean posterior over all reports."""
    expected_counts = (
        posteriors.select(*NOISY_PAIR_COLUMNS, *ONE_HOT_ROUTE_COLUMNS, "posterior")
        .join(histogram, list(NOISY_PAIR_COLUMNS))
        .groupBy(*ONE_HOT_ROUTE_COLUMNS)
        .agg(F.sum(col("posterior") * col("reports")).alias("theta"))
    )
    return normalize_estimate(expected_counts)


def em_step_size(previous: DataFrame, updated: DataFrame) -> DataFrame:
    """Return one row with ``step_size``, the largest absolute change in any route's weight."""
    signed = updated.select(*ONE_HOT_ROUTE_COLUMNS, "theta").unionByName(
        previous.select(*ONE_HOT_ROUTE_COLUMNS, (-col("theta")).alias("theta"))
    )
    deltas = signed.groupBy(*ONE_HOT_ROUTE_COLUMNS).agg(
        F.abs(F.sum("theta")).alias("change")
    )
    return deltas.agg(F.max("change").alias("step_size"))


def normalize_estimate(weights: DataFrame) -> DataFrame:
    """Scale ``theta`` to sum to 1."""
    return weights.withColumn("theta", share_of_total("theta"))


def run_em(
    histogram: DataFrame,
    likelihoods: DataFrame,
    weights: DataFrame,
    width: int,
    stop: StopRule,
) -> DataFrame:
    """Run EM from the initial ``weights`` until the ``stop`` rule is met.

    Both large tables stay partitioned by noisy pair, so each iteration shuffles only route totals.
    """
    num_partitions = task_count(histogram.sparkSession)
    with (
        cached(histogram.repartition(num_partitions, *NOISY_PAIR_COLUMNS)) as histogram,
        cached(
            likelihoods.repartition(
                num_partitions, *NOISY_PAIR_COLUMNS
            ).sortWithinPartitions(*NOISY_PAIR_COLUMNS)
        ) as cached_likelihoods,
    ):
        for step in range(1, stop.max_steps + 1):
            start_time = time.monotonic()
            updated = checkpoint_table(
                em_maximization_step(
                    histogram, em_expectation_step(cached_likelihoods, weights)
                )
            )
            delta = em_step_size(weights, updated).first().step_size
            weights = updated
            seconds = time.monotonic() - start_time
            log.info("step %d: largest change %.6g in %.2f s", step, delta, seconds)
            if stop.stops(step, delta, width**2):
                break
    return weights
