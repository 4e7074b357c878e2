"""Tests for trajectory reconstruction, synthesis and two-leg paths against reference computations."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from hushroute import Zones
from hushroute.bounded import create_local_df
from hushroute.operators.synthesis import generate_synthetic_trajectories
from hushroute.operators.ways import MovementModel, reconstruct_trajectories
from hushroute.queries import inputs_sql, recovery
from hushroute.sources import schemas
from tests.brute_force import (
    STUDY_RATES,
    iterate,
    likelihood_matrix,
    string_likelihoods,
)
from tests.support import assert_same_rows, collect_rows

ZONES = Zones(("c", "b", "a"))
WEIGHTS = np.array([[0.05, 0.3, 0.0], [0.02, 0.03, 0.25], [0.2, 0.1, 0.05]])
P, Q = 0.7, 0.2
MOVEMENTS = {1: MovementModel(WEIGHTS, P * (1 - Q) / (Q * (1 - P)))}


def compute_stop_posteriors(pairs, weights, p, q):
    transitions = weights / weights.sum(axis=1, keepdims=True)
    steps = [
        np.outer(*(string_likelihoods(bits, p, q) for bits in pair)) * transitions
        for pair in pairs
    ]
    forward = [weights.sum(axis=1)]
    backward = [np.ones(len(weights))]
    for forward_step, backward_step in zip(steps, reversed(steps)):
        forward.append(forward[-1] @ forward_step / forward[-1].sum())
        backward.append(backward_step @ backward[-1] / backward[-1].sum())
    joint = np.array(forward) * backward[::-1]
    return joint / joint.sum(axis=1, keepdims=True)


def iter_most_likely_zones(posteriors, codes):
    for stop_no, row in enumerate(posteriors, start=1):
        _, code, posterior = min(zip(-row.round(9), codes, row.tolist()))
        yield stop_no, code, posterior


def assert_sampled_from(sampled_zones, weights, codes):
    counts = Counter(sampled_zones)
    for code, mean in zip(codes, counts.total() * weights / weights.sum()):
        assert abs(counts[code] - mean) <= 6 * math.sqrt(mean) + 6 * (mean > 0)


def assert_transitions_match_weights(rows, lengths, weights, codes):
    trajectories = [
        list(trips) for _, trips in groupby(sorted(rows), lambda row: row[0])
    ]
    assert [(trajectory[0][0], len(trajectory)) for trajectory in trajectories] == list(
        enumerate(sorted(lengths)[::-1], start=1)
    )
    next_zones = defaultdict(list)
    for trajectory in trajectories:
        assert [trip[1] for trip in trajectory] == list(range(1, len(trajectory) + 1))
        for *_, start, end in trajectory:
            next_zones[None, start].append(end)
        for first, second in pairwise(trajectory):
            assert first[3] == second[2]
            next_zones[first[2:]].append(second[3])
    assert_sampled_from(
        [trajectory[0][2] for trajectory in trajectories], weights.sum(axis=1), codes
    )
    for (_, zone), sampled_zones in next_zones.items():
        assert_sampled_from(sampled_zones, weights[codes.index(zone)], codes)


def test_reference_forward_backward_matches_exhaustive_enumeration():
    pairs = [("100", "011"), ("000", "001"), ("101", "110")]
    marginals = np.zeros((4, 3))
    for trajectory in product(range(3), repeat=4):
        probability = WEIGHTS[trajectory[0]].sum()
        for (start, end), (a, b) in zip(pairs, pairwise(trajectory)):
            probability *= WEIGHTS[a, b] / WEIGHTS[a].sum()
            probability *= (
                string_likelihoods(start, P, Q)[a] * string_likelihoods(end, P, Q)[b]
            )
        marginals[range(4), trajectory] += probability
    assert compute_stop_posteriors(pairs, WEIGHTS, P, Q) == pytest.approx(
        marginals / marginals[0].sum()
    )


def test_split_trajectory_matches_full_sequence_decoding(spark):
    rng = np.random.default_rng(0)
    now = datetime(2025, 3, 3, tzinfo=timezone.utc)
    rows, expected = [], []
    for taxi_id, length in {"long": 1500, "short": 4, "": 1}.items():
        pairs = [(f"{a:03b}", f"{b:03b}") for a, b in rng.integers(8, size=(length, 2))]
        rows += [
            (report_id, 1, taxi_id, now, now, *pair)
            for report_id, pair in enumerate(pairs)
        ]
        stops = iter_most_likely_zones(
            compute_stop_posteriors(pairs, WEIGHTS, P, Q), ZONES.codes
        )
        expected += [(1, taxi_id, *stop) for stop in stops]
    rows += [
        (0, 1, None, now, now, "100", "100"),
        (9, 1, "short", None, now, "100", "100"),
    ]
    reports_df = create_local_df(spark, rows[::-1], schemas.DEVICE_REPORTS)
    assert_same_rows(
        reconstruct_trajectories(reports_df, MOVEMENTS, ZONES, section_rows=32),
        expected,
    )


def test_reconstructed_trajectories_use_per_campaign_fit(spark, data):
    rows = data.rows(f"""WITH {inputs_sql.CAMPAIGN_REPORTS}
        SELECT campaign_id, dest_size, p, q, IF(sent_at IS NOT NULL, taxi_id, NULL) AS taxi,
            noise_start, noise_end
        FROM accepted_reports ORDER BY campaign_id, taxi, sent_at, report_id""")
    expected = []
    for (campaign_id, num_zones, p, q), reports in groupby(rows, lambda row: row[:4]):
        reports = list(reports)
        likelihoods = likelihood_matrix((*row[5:], p, q) for row in reports)
        theta = iterate(likelihoods, stops=(0.001 / num_zones**2).__gt__)[-1].reshape(
            num_zones, num_zones
        )
        for taxi_id, trajectory in groupby(
            (row for row in reports if row[4] is not None), lambda r: r[4]
        ):
            posteriors = compute_stop_posteriors(
                [row[5:] for row in trajectory], theta, p, q
            )
            expected += [
                (campaign_id, taxi_id, *stop)
                for stop in iter_most_likely_zones(posteriors, data.codes)
            ]
    assert_same_rows(recovery.reconstruct_ways(spark, data.path), expected)


def test_long_synthetic_trajectory_is_one_markov_chain_across_segments(spark):
    trips_df = spark.range(60_000).selectExpr(
        "IF(id < 30000, 'long', string(id % 3000)) AS taxi_id"
    )
    # Dummy secret for testing only.
    synthetic_df = generate_synthetic_trajectories(
        trips_df, WEIGHTS, ZONES, "made up", leg_trips=4
    )
    assert_transitions_match_weights(
        collect_rows(synthetic_df), [30_000] + [10] * 3000, WEIGHTS, ZONES.codes
    )


def test_synthetic_trajectories_match_recovered_route_distribution(spark, data):
    rows = data.rows(
        f"WITH {inputs_sql.build_study_ctes(15)} SELECT taxi_id, noise_start, noise_end FROM usable"
    )
    weights = iterate(likelihood_matrix(row[1:] for row in rows))[-1].reshape(15, 15)
    lengths = Counter(row[0] for row in rows if row[0] is not None).values()
    synthetic_df = recovery.synthetic_ways(spark, data.path)
    assert synthetic_df.dtypes[:2] == [("way_id", "bigint"), ("trip_no", "bigint")]
    assert_transitions_match_weights(
        collect_rows(synthetic_df), lengths, weights, data.codes[:15]
    )


def test_top_recovered_paths_match_brute_force_fit_on_all_triples(spark, data):
    rows = data.rows(
        f"""WITH {inputs_sql.build_study_ctes(15)}
        SELECT DISTINCT taxi_id, day_no, time_slot, noise_start, noise_end FROM usable
        WHERE taxi_id IS NOT NULL AND day_no IS NOT NULL AND time_slot IS NOT NULL ORDER BY ALL"""
    )
    likelihoods = []
    for first, second in pairwise(rows):
        if first[0] == second[0]:
            a, b, c, d = (
                string_likelihoods(bits, *STUDY_RATES)
                for bits in first[3:] + second[3:]
            )
            likelihoods.append(np.kron(np.kron(a, b * c), d))
    theta = iterate(np.array(likelihoods))[-1]
    ranked = sorted(
        zip(-theta.round(9), product(data.codes[:15], repeat=3), theta.tolist())
    )
    expected = [
        (rank, *path, weight)
        for rank, (_, path, weight) in enumerate(ranked[:10], start=1)
    ]
    assert_same_rows(recovery.top_recovered_paths(spark, data.path), expected)
