"""Tests for likelihoods and EM fits: exact small cases and consistency across implementations."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lpad, udf

from hushroute import Mechanism, StopRule, Zones
from hushroute.bounded import create_local_df
from hushroute.operators import blocks, em_fit, em_steps, likelihood
from hushroute.operators.bootstrap import resample_histogram
from hushroute.operators.em_fit import RouteFitter, fit_routes
from hushroute.operators.estimates import (
    estimate_from_priors,
    create_initial_weights,
    trace_fit,
)
from hushroute.operators.likelihood import endpoint_likelihoods, likelihood_table
from hushroute.operators.reports import with_mechanism
from hushroute.plans.prepare import store_likelihood_table
from hushroute.sources import schemas
from tests.brute_force import iterate, likelihood_matrix
from tests.support import assert_same_rows, collect_rows

QUARTER_Q_MECHANISM = Mechanism(epsilon=math.log(4), p=0.5)
PAIRS = [
    ("10", "01", 3),
    ("10", "10", 1),
    ("11", "01", 2),
    ("00", "11", 1),
    ("01", "10", 1),
]
ROUTES = [("10", "10"), ("10", "01"), ("01", "10"), ("01", "01")]
FIRST_ITERATION_WEIGHTS = [29 / 128, 47 / 128, 23 / 128, 29 / 128]
SECOND_ITERATION_WEIGHTS = [0.197493016, 0.476614704, 0.134613550, 0.191278730]


@pytest.fixture
def histogram(spark):
    pairs = create_local_df(
        spark, PAIRS, "noise_start string, noise_end string, reports bigint"
    )
    return with_mechanism(pairs, QUARTER_Q_MECHANISM)


def collect_route_weights(df):
    weights_by_route = {row[:2]: row.theta for row in df.collect()}
    return [weights_by_route.get(route) for route in ROUTES]


def test_endpoint_likelihoods(spark):
    cases = [
        ("100", 0.5, 0.25, 9 / 32),
        ("010", 0.5, 0.25, 3 / 32),
        ("000", 0.5, 0.25, 9 / 32),
        ("111", 0.5, 0.25, 1 / 32),
        ("100", 0.75, 0.25, 27 / 64),
    ]
    bits_df = create_local_df(
        spark, [case[:3] for case in cases], "bits string, p double, q double"
    )
    assert_same_rows(
        endpoint_likelihoods(bits_df).where("zone_pos = 1").drop("zone_pos"), cases
    )


def test_likelihoods_of_all_bit_strings_sum_to_one(spark):
    bits_df = spark.range(64).select(lpad(F.bin("id"), 6, "0").alias("bits"))
    likelihoods = endpoint_likelihoods(with_mechanism(bits_df, Mechanism(0.3, 0.6)))
    assert_same_rows(
        likelihoods.groupBy("zone_pos").sum("likelihood"),
        [(z, 1.0) for z in range(1, 7)],
    )


def test_likelihood_table_evaluates_each_bit_string_once(spark, histogram, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    unset_likelihood = likelihood.unset_likelihood

    @udf("double")
    def count_calls(value):
        call_count.add(1)
        return value

    monkeypatch.setattr(
        likelihood, "unset_likelihood", lambda s: count_calls(unset_likelihood(s))
    )
    assert len(
        collect_rows(likelihood_table(histogram, 2, QUARTER_Q_MECHANISM))
    ) == len(PAIRS) * len(ROUTES)
    assert call_count.value == 2 * len(PAIRS)


def test_stored_likelihoods_omit_parquet_statistics_and_definition_levels(
    spark, histogram, tmp_path
):
    histogram.write.parquet(str(tmp_path / "noise"))
    likelihoods = store_likelihood_table(
        spark, str(tmp_path / "noise"), str(tmp_path / "table"), QUARTER_Q_MECHANISM
    )
    assert_same_rows(
        likelihoods, collect_rows(likelihood_table(histogram, 2, QUARTER_Q_MECHANISM))
    )
    footers = map(pq.read_metadata, (tmp_path / "table").glob("part-*"))
    footer = max(footers, key=lambda metadata: metadata.num_rows)
    assert [footer.row_group(0).column(n).is_stats_set for n in range(5)] == [False] * 5
    assert [footer.schema.column(n).max_definition_level for n in range(4)] == [0] * 4


def test_single_relational_em_iteration(spark, histogram):
    prior = em_steps.uniform_prior(em_steps.candidate_routes(spark, 2), 2)
    posteriors = em_steps.em_expectation_step(
        likelihood_table(histogram, 2, QUARTER_Q_MECHANISM), prior
    )
    updated = em_steps.em_maximization_step(histogram, posteriors)
    assert collect_route_weights(updated) == pytest.approx(FIRST_ITERATION_WEIGHTS)
    assert em_steps.em_step_size(prior, updated).first().step_size == pytest.approx(
        15 / 128
    )


@pytest.mark.parametrize(
    "stop, expected",
    [
        (StopRule.exactly(2), SECOND_ITERATION_WEIGHTS),
        (StopRule(until="first_large_step"), FIRST_ITERATION_WEIGHTS),
    ],
)
def test_relational_and_matrix_fits_agree(spark, histogram, stop, expected):
    prior = em_steps.uniform_prior(em_steps.candidate_routes(spark, 2), 2)
    likelihoods = likelihood_table(histogram, 2, QUARTER_Q_MECHANISM)
    with_duplicates = likelihoods.unionByName(likelihoods.where("noise_start = '10'"))
    relational_fit = em_steps.run_em(histogram, with_duplicates, prior, 2, stop)
    assert collect_route_weights(relational_fit) == pytest.approx(expected)
    assert fit_routes(histogram, stop).first().theta == pytest.approx(expected)


def test_zero_initial_weight_stays_zero(spark, histogram):
    initial_weights = create_initial_weights(spark, np.array([[0.25, 0.25], [0.25, 0]]))
    fit = fit_routes(histogram, StopRule.exactly(1), start=initial_weights).first()
    assert fit.theta == pytest.approx([11 / 39, 379 / 780, 181 / 780, 0])


@pytest.mark.parametrize("scale", [1e-300, 1.5e308])
def test_estimate_is_invariant_to_prior_scale(spark, histogram, scale):
    rows = [
        ("a", "a", scale),
        ("a", "b", scale),
        ("b", "a", scale),
        ("b", "b", -scale),
    ] * 2
    priors = create_local_df(spark, rows, schemas.ROUTE_PRIORS)
    estimate = estimate_from_priors(
        histogram, priors, Zones(("a", "b")), StopRule.exactly(1)
    )
    assert_same_rows(estimate.select("theta"), [(11 / 39,), (379 / 780,), (181 / 780,)])


def test_fit_is_empty_without_reports_or_allowed_routes(spark, histogram):
    zero_priors = create_local_df(spark, [("a", "a", 0.0)], schemas.ROUTE_PRIORS)
    assert fit_routes(histogram.limit(0), StopRule()).isEmpty()
    assert estimate_from_priors(
        histogram, zero_priors, Zones(("a", "b")), StopRule()
    ).isEmpty()


def test_trace_has_nondecreasing_log_likelihood_and_stops_at_convergence(histogram):
    steps = sorted(trace_fit(histogram, StopRule(threshold=0.01)).collect())
    log_likelihoods = [step.log_likelihood for step in steps]
    assert 2 < len(steps) < 100
    assert log_likelihoods == sorted(log_likelihoods)
    assert [step.converged for step in steps] == [False] * (len(steps) - 1) + [True]


@pytest.mark.parametrize(
    "task_pairs, values_per_pass",
    [(10**6, 10**6), (100, 10**6), (0, 10**6), (0, 1)],
    ids=["in tasks", "mixed", "in passes", "in waves with a second aggregation"],
)
def test_fit_is_consistent_across_execution_modes(
    spark, monkeypatch, task_pairs, values_per_pass
):
    monkeypatch.setattr(blocks, "BLOCK_PAIRS", 1100)
    monkeypatch.setattr(em_fit, "_MAX_VALUES_PER_PASS", values_per_pass)
    rng = random.Random(5)

    def make_report(width):
        bit_strings = ["".join(rng.choices("001", k=width)) for _ in range(2)]
        return (*bit_strings, *rng.choice([(0.5, 0.2), (0.5, 0.2), (0.3, 0.6)]))

    groups = {
        "wide": [make_report(9) for _ in range(5000)],
        None: [make_report(2) for _ in range(50)],
        "one zone": [make_report(1)],
    }
    initial_weights = {None: np.array([0.7, 0.0, 0.2, 0.1])}
    rows = [
        (name, *pair, n)
        for name, reports in groups.items()
        for pair, n in Counter(reports).items()
    ]
    histogram = create_local_df(
        spark,
        rows,
        "name string, noise_start string, noise_end string, p double, q double, n long",
    ).withColumnRenamed("n", "reports")
    initial_weights_df = create_local_df(
        spark,
        [(None, 2, 2, initial_weights[None].tolist()), ("no reports", 1, 1, [1.0])],
        "name string, start_width int, end_width int, theta array<double>",
    )

    fitter = RouteFitter(
        histogram.coalesce(2), ["name"], scored="reports", task_pairs=task_pairs
    )
    fits = fitter.fit(StopRule(max_steps=4), initial_weights_df).collect()
    assert Counter(fit["name"] for fit in fits) == Counter(groups.keys())
    for fit in fits:
        likelihoods = likelihood_matrix(groups[fit["name"]])
        tolerance = 0.001 / likelihoods.shape[1]
        history = iterate(
            likelihoods, 4, initial_weights.get(fit["name"]), stops=tolerance.__gt__
        )
        assert (fit.reports, fit.iterations) == (len(likelihoods), len(history) - 1)
        assert fit.converged == (fit["name"] == "one zone")
        assert fit.theta == pytest.approx(history[-1], rel=1e-10)
        assert fit.scores == pytest.approx(
            [np.log(likelihoods @ t).sum() for t in history]
        )


def test_distributed_fit_survives_cache_eviction(spark, histogram, monkeypatch):
    sum_expectations = em_fit._sum_expectations

    def sum_then_clear_cache(*args):
        sums = sum_expectations(*args)
        spark.catalog.clearCache()
        return sums

    monkeypatch.setattr(em_fit, "_sum_expectations", sum_then_clear_cache)
    (fit,) = RouteFitter(histogram, task_pairs=0).fit(StopRule.exactly(2)).collect()
    assert fit.theta == pytest.approx(SECOND_ITERATION_WEIGHTS)


def test_em_pass_collects_one_sum_per_route_regardless_of_task_count(
    histogram, monkeypatch
):
    to_arrow, collected = type(histogram).toArrow, []

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    fitter = RouteFitter(
        histogram.repartitionByRange(5, "noise_start", "noise_end"), task_pairs=0
    )
    monkeypatch.setattr(type(histogram), "toArrow", spy_to_arrow)
    (fit,) = fitter.fit(StopRule.exactly(2)).collect()
    assert fit.theta == pytest.approx(SECOND_ITERATION_WEIGHTS)
    assert [len(sums) for sums in collected] == [len(ROUTES) + 1] * 2


def test_em_pass_limits_partition_count_by_input_size(spark, monkeypatch):
    sum_expectations = em_fit._sum_expectations
    partition_counts = []
    cores = spark.sparkContext.defaultParallelism

    def spy_sum_expectations(partitioned_df, *args):
        partition_counts.append(partitioned_df.rdd.getNumPartitions())
        return sum_expectations(partitioned_df, *args)

    monkeypatch.setattr(blocks, "BLOCK_PAIRS", 16)
    monkeypatch.setattr(em_fit, "task_count", lambda spark: 3 * cores)
    monkeypatch.setattr(em_fit, "_sum_expectations", spy_sum_expectations)
    bits = lpad(F.bin("id"), 16, "0")
    pairs = spark.range(64 * cores).withColumns(
        {"noise_start": bits, "noise_end": bits, "reports": lit(1)}
    )
    RouteFitter(with_mechanism(pairs, QUARTER_Q_MECHANISM), task_pairs=0).fit(
        StopRule.exactly(1)
    )
    assert partition_counts == [cores]


def test_lookup_table_fit_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(em_fit, "_MIN_TABLED_PAIRS", 0)
    monkeypatch.setattr(em_fit, "_expectations", None)
    rng = random.Random(7)

    def make_report(width):
        bit_strings = ["".join(rng.choices("001", k=width)) for _ in range(2)]
        return (*bit_strings, *rng.choice([(0.5, 0.2), (0.3, 0.6)]))

    groups = {
        w: [make_report(w) for _ in range(200)] + [make_report(w)] * 300
        for w in (1, 15, 25, 31)
    }
    rows = [
        (*pair, n)
        for reports in groups.values()
        for pair, n in Counter(reports).items()
    ]
    schema = "noise_start string, noise_end string, p double, q double, reports long"
    fitter = RouteFitter(create_local_df(spark, rows, schema), task_pairs=0)
    fits = fitter.fit(StopRule.exactly(3)).collect()
    assert sorted((fit.start_width, fit.reports) for fit in fits) == [
        (w, 500) for w in groups
    ]
    for fit in fits:
        history = iterate(likelihood_matrix(groups[fit.start_width]), 3)
        assert fit.theta == pytest.approx(history[-1], rel=1e-10)


@pytest.mark.parametrize("branching", [4096, 2], ids=["one level", "three levels"])
def test_resamples_are_multinomial_and_preserve_sample_size(histogram, branching):
    counts = np.zeros((2001, len(PAIRS)))
    index_by_pair = {pair[:2]: index for index, pair in enumerate(PAIRS)}
    resampled = resample_histogram(histogram, 2000, seed=1, branching=branching)
    for *_, start, end, resample, reports in collect_rows(resampled):
        counts[resample, index_by_pair[start, end]] = reports
    original = np.array([pair[2] for pair in PAIRS])
    assert (counts[0] == original).all()
    assert (counts.sum(axis=1) == 8).all()
    assert counts[1:].mean(axis=0) == pytest.approx(original, abs=0.15)
    assert counts[1:].var(axis=0) == pytest.approx(
        original * (1 - original / 8), rel=0.2
    )
