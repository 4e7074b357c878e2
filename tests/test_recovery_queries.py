"""Check the iterative queries against a brute-force fit on the explicit likelihood matrix."""

import logging
import math
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pytest

from hushroute.plans import recover
from hushroute.queries import inputs_sql, privacy_sql, recovery, stages, streams
from tests import brute_force
from tests.brute_force import all_routes, iterate, likelihood_matrix, total_variation
from tests.support import DataFolder, assert_same_rows


@dataclass
class Study:
    codes: list[str]
    times: list[tuple]
    labels: list[tuple]
    likelihoods: np.ndarray
    history: list[np.ndarray]

    @classmethod
    def load(cls, data: DataFolder, width: int) -> "Study":
        rows = data.rows(
            f"WITH {inputs_sql.build_study_ctes(width)} SELECT * FROM usable"
        )
        likelihoods = likelihood_matrix(row[5:] for row in rows)
        times = [row[1:3] for row in rows]
        labels = [row[3:5] for row in rows]
        return cls(data.codes[:width], times, labels, likelihoods, iterate(likelihoods))

    @property
    def truth(self) -> np.ndarray:
        return brute_force.shares(self.labels, self.codes)


@pytest.fixture(scope="module")
def narrow(data):
    return Study.load(data, 5)


@pytest.fixture(scope="module")
def wide(data):
    return Study.load(data, 15)


@pytest.fixture(scope="module")
def campaigns(data):
    """Return accepted reports as ``(start, end, p, q)``, keyed by campaign ID and width."""
    reports = defaultdict(list)
    for campaign, width, *report in data.rows(
        f"""WITH {inputs_sql.CAMPAIGN_REPORTS}
        SELECT campaign_id, dest_size, noise_start, noise_end, p, q FROM accepted_reports"""
    ):
        reports[campaign, width].append(report)
    return reports


def build_route_rows(codes, *columns):
    return [(*route, *values) for route, *values in zip(all_routes(codes), *columns)]


def make_convergence_check(width):
    return lambda change: change < 0.001 / width**2


def compute_last_max_change(history):
    return float(np.abs(history[-1] - history[-2]).max())


def compute_true_shares(data, visits_table="taxi_visits"):
    """Return the true shares of the 25 five-zone routes and the trip count."""
    labels = data.rows(
        f"""WITH {inputs_sql.PARSED_VISITS}, {inputs_sql.trips(5, visits_table)}
        SELECT start_zone, end_zone FROM trip_rows"""
    )
    return brute_force.shares(labels, data.codes[:5]), len(labels)


def assert_close_and_better_than_uniform(actual, expected, trip_count):
    """Assert that the estimate is within tolerance and the uniform distribution is not.

    The tolerance is only meaningful when there are enough trips for a poor fit to exceed it.
    """
    uniform_distance = total_variation(np.full(25, 1 / 25), expected)
    assert (
        total_variation(actual, expected)
        <= 20 / math.sqrt(trip_count)
        < uniform_distance
    )


def export_restricted_fit(study, stop_condition):
    """Return the result rows of a fit restricted to routes present in the ground truth."""
    width = len(study.codes)
    theta = iterate(
        study.likelihoods, start=(study.truth > 0) / width**2, stops=stop_condition
    )[-1]
    return [
        row
        for row in build_route_rows(
            brute_force.one_hot_masks(width), study.truth, theta
        )
        if row[2] > 0
    ]


def test_recover_routes(spark, data, wide):
    assert_same_rows(
        stages.recover_routes(spark, data.path),
        export_restricted_fit(wide, make_convergence_check(15)),
    )


def test_distributed_recover_routes_logs_each_step(
    spark, data, wide, monkeypatch, caplog
):
    monkeypatch.setattr(
        recover, "recover_routes", partial(recover.recover_routes, task_pairs=0)
    )
    with caplog.at_level(logging.INFO, "hushroute"):
        assert_same_rows(
            stages.recover_routes(spark, data.path),
            export_restricted_fit(wide, make_convergence_check(15)),
        )
    steps = re.findall(r"step (\d+): largest change \S+ in [\d.]+ s", caplog.text)
    assert steps == [str(step + 1) for step in range(len(steps))]
    assert f"converged after {len(steps)} steps" in caplog.text


def test_recover_routes_at_first_large_step(spark, data, narrow):
    expected = export_restricted_fit(narrow, lambda change: change >= 0.001)
    assert_same_rows(
        stages.recover_routes_at_first_large_step(spark, data.path), expected
    )


def test_resumed_recovery_matches_uninterrupted_run(spark, data, wide):
    expected = build_route_rows(wide.codes, wide.history[40], wide.history[100])
    assert_same_rows(stages.recover_routes_resume(spark, data.path), expected)


def test_route_study_approximates_fit_on_expected_reports(spark):
    data = DataFolder.given("sf0.1")
    true_shares, trip_count = compute_true_shares(data, "parsed_visits")
    result = {
        row[:2]: row[2:] for row in stages.route_study(spark, data.path).collect()
    }
    actual = np.array(
        [
            result.get(route, (0, 0))
            for route in all_routes(brute_force.one_hot_masks(5))
        ]
    )
    expected = brute_force.fit_on_expected_reports(
        true_shares, *brute_force.STUDY_RATES
    )
    assert len(result) == np.count_nonzero(true_shares)
    assert actual[:, 0] == pytest.approx(true_shares)
    assert actual[:, 1].sum() == pytest.approx(1)
    assert_close_and_better_than_uniform(actual[:, 1], expected, trip_count)


def test_fit_without_ground_truth_and_export(spark, data, narrow):
    history = iterate(narrow.likelihoods, stops=make_convergence_check(5))
    theta = history[-1]
    fit_status = (len(history) - 1, compute_last_max_change(history) < 0.001 / 25)
    fitted_rows = build_route_rows(narrow.codes, theta)
    assert_same_rows(
        recovery.em_fit(spark, data.path), [(*row, *fit_status) for row in fitted_rows]
    )

    interzone_total = sum(weight for start, end, weight in fitted_rows if start != end)
    normalized_rows = [
        (start, end, weight / interzone_total)
        for start, end, weight in fitted_rows
        if start != end
    ]
    assert_same_rows(recovery.normalize_estimate(spark, data.path), normalized_rows)

    comparison_rows = build_route_rows(
        brute_force.one_hot_masks(5), narrow.truth, theta
    )
    assert_same_rows(stages.export_result_csv(spark, data.path), comparison_rows)


def test_trace(spark, data, wide):
    expected = []
    for step in range(1, 101):
        change = compute_last_max_change(wide.history[: step + 1])
        log_likelihood = np.log(wide.likelihoods @ wide.history[step]).sum()
        expected.append((step, change, log_likelihood, change < 0.001 / 225))
        if expected[-1][-1]:
            break
    assert_same_rows(recovery.em_trace(spark, data.path), expected)


def test_warm_start(spark, data, wide):
    prior = np.zeros((15, 15))
    for _, _, start, end, weight in data.rows(
        f"WITH {inputs_sql.priors(15)} SELECT * FROM priors"
    ):
        prior[start - 1, end - 1] = weight
    history = iterate(
        wide.likelihoods, start=prior.ravel(), stops=make_convergence_check(15)
    )
    fitted_rows = build_route_rows(wide.codes, history[-1], prior.ravel())
    expected = [(*row[:3], len(history) - 1) for row in fitted_rows if row[3] > 0]
    assert_same_rows(recovery.em_warm_start(spark, data.path), expected)


def test_top_recovered_routes(spark, data, wide):
    rows = build_route_rows(wide.codes, wide.history[-1], wide.truth)
    top_indexes = brute_force.get_top_route_indexes(wide.history[-1], wide.codes)
    expected = [(rank, *rows[index]) for rank, index in enumerate(top_indexes, start=1)]
    assert_same_rows(recovery.top_recovered_routes(spark, data.path), expected)


def test_estimate_error(spark, data, wide):
    errors = np.abs(wide.history[-1] - wide.truth)
    top_route_sets = [
        set(brute_force.get_top_route_indexes(weights, wide.codes))
        for weights in (wide.history[-1], wide.truth)
    ]
    expected = (
        errors.mean(),
        errors.max(),
        errors.sum() / 2,
        len(top_route_sets[0] & top_route_sets[1]),
    )
    assert_same_rows(recovery.estimate_error(spark, data.path), [expected])


def test_comparison_and_transitions(spark, data, narrow):
    def condition_on_start_zone(weights):
        rows = weights.reshape(5, 5)
        return [cell / row.sum() if row.any() else None for row in rows for cell in row]

    theta = narrow.history[-1]
    joint = build_route_rows(narrow.codes, narrow.truth, theta)
    conditional = build_route_rows(
        narrow.codes,
        condition_on_start_zone(theta),
        condition_on_start_zone(narrow.truth),
    )
    assert_same_rows(recovery.compare_with_truth(spark, data.path), joint)
    assert_same_rows(recovery.recovered_transitions(spark, data.path), conditional)


def test_accuracy_by_volume(spark, data, narrow):
    expected = []
    for last_day in range(1, 8):
        indexes = [
            i
            for i, (day, _) in enumerate(narrow.times)
            if day in range(1, last_day + 1)
        ]
        true_shares = brute_force.shares(
            [narrow.labels[i] for i in indexes], narrow.codes
        )
        distance = total_variation(
            iterate(narrow.likelihoods[indexes])[-1], true_shares
        )
        expected.append((last_day, len(indexes), distance))
    assert_same_rows(recovery.accuracy_by_volume(spark, data.path), expected)


def test_fit_by_slot(spark, data, narrow):
    indexes_by_slot = defaultdict(list)
    for index, (day, slot) in enumerate(narrow.times):
        if day in range(1, 8) and slot in range(48):
            indexes_by_slot[day, slot].append(index)
    expected = [
        (*slot, *row, len(indexes))
        for slot, indexes in indexes_by_slot.items()
        for row in build_route_rows(
            narrow.codes, iterate(narrow.likelihoods[indexes])[-1]
        )
    ]
    assert_same_rows(recovery.em_fit_by_slot(spark, data.path), expected)


def test_holdout_selection(spark, data, wide):
    train_mask = np.array([day is not None and day % 2 == 1 for day, _ in wide.times])
    history = iterate(wide.likelihoods[train_mask])
    scores = [np.log(wide.likelihoods[~train_mask] @ theta).mean() for theta in history]
    best_step = int(np.round(scores, 9).argmax())
    expected = [(step, score, step == best_step) for step, score in enumerate(scores)]
    assert_same_rows(recovery.em_holdout_selection(spark, data.path), expected)


@pytest.fixture(scope="module")
def refits(narrow):
    """Return the final EM weights for each of 2,000 bootstrap resamples."""
    unique_likelihoods, counts = np.unique(
        narrow.likelihoods, axis=0, return_counts=True
    )
    resamples = np.random.default_rng(1).multinomial(
        counts.sum(), counts / counts.sum(), 2000
    )
    weights = np.full((len(resamples), 25), 1 / 25)
    for _ in range(100):
        weights *= (
            (resamples / (weights @ unique_likelihoods.T))
            @ unique_likelihoods
            / counts.sum()
        )
    return weights


def test_rank_stability_approximates_larger_bootstrap(spark, data, narrow, refits):
    ranks = (-refits).argsort(axis=1).argsort(axis=1) + 1
    result = {
        row[:2]: row for row in recovery.top_route_stability(spark, data.path).collect()
    }
    assert sum(row.top_share for row in result.values()) == pytest.approx(5)
    for rank, index in enumerate(
        brute_force.get_top_route_indexes(narrow.history[-1], narrow.codes, 25), start=1
    ):
        row = result[all_routes(narrow.codes)[index]]
        assert row.route_rank == rank
        assert row.top_share == pytest.approx((ranks[:, index] <= 5).mean(), abs=0.2)
        assert (
            abs(row.mean_rank - ranks[:, index].mean())
            <= 0.45 * ranks[:, index].std() + 0.02
        )


def test_bootstrap_intervals_approximate_larger_bootstrap(spark, data, narrow, refits):
    lower_bounds, upper_bounds = np.percentile(refits, [2.5, 97.5], axis=0)

    result = {
        row[:2]: row for row in recovery.bootstrap_intervals(spark, data.path).collect()
    }
    assert len(result) == 25
    for index, route in enumerate(all_routes(narrow.codes)):
        row, tolerance = result[route], 0.6 * (
            upper_bounds[index] - lower_bounds[index]
        )
        assert row.theta == pytest.approx(narrow.history[-1][index], rel=1e-9)
        assert 1 / 1.6 <= row.std_error / refits[:, index].std() <= 1.6
        assert abs(row.low - lower_bounds[index]) <= tolerance
        assert abs(row.high - upper_bounds[index]) <= tolerance


def test_fit_per_campaign(spark, data, campaigns):
    expected = []
    for (campaign, width), reports in campaigns.items():
        history = iterate(
            likelihood_matrix(reports), stops=make_convergence_check(width)
        )
        fit_status = (
            len(history) - 1,
            compute_last_max_change(history) < 0.001 / width**2,
        )
        fitted_rows = build_route_rows(data.codes[:width], history[-1])
        expected += [(campaign, *row, *fit_status) for row in fitted_rows]
    assert_same_rows(recovery.em_fit_campaigns(spark, data.path), expected)


def test_screened_routes(spark, data, campaigns):
    unflagged_reports = defaultdict(list)
    for campaign, *report in data.rows(f"""WITH {inputs_sql.CAMPAIGN_REPORTS}
        SELECT campaign_id, noise_start, noise_end, p, q
        FROM accepted_reports LEFT JOIN ({privacy_sql.DEVICE_BIT_SCORES}) USING (taxi_id)
        WHERE flagged IS NOT TRUE"""):
        unflagged_reports[campaign].append(report)
    expected = []
    for (campaign, width), reports in campaigns.items():
        fits = [
            iterate(likelihood_matrix(rows))[-1] if rows else [None] * width**2
            for rows in (reports, unflagged_reports[campaign])
        ]
        expected += [
            (campaign, *row) for row in build_route_rows(data.codes[:width], *fits)
        ]
    assert_same_rows(recovery.screened_routes(spark, data.path), expected)


def test_pooled_fit(spark, data, campaigns):
    reports_by_width = defaultdict(list)
    for (_, width), reports in campaigns.items():
        reports_by_width[width] += reports
    expected = [
        (width, *row, len(reports))
        for width, reports in reports_by_width.items()
        for row in build_route_rows(
            data.codes[:width], iterate(likelihood_matrix(reports))[-1]
        )
    ]
    assert_same_rows(recovery.em_fit_pooled(spark, data.path), expected)


def test_zone_shares(spark, data, campaigns):
    expected = []
    for (campaign, _), reports in campaigns.items():
        for index, endpoint in enumerate(("start", "end")):
            likelihoods = [
                brute_force.string_likelihoods(row[index], *row[2:]) for row in reports
            ]
            shares = iterate(np.array(likelihoods))[-1]
            expected += [
                (campaign, endpoint, code, share)
                for code, share in zip(data.codes, shares)
            ]
    assert_same_rows(recovery.em_zone_shares(spark, data.path), expected)


def test_live_progress_logs_every_step_of_every_campaign(
    spark, data, campaigns, caplog
):
    expected = []
    for (campaign, width), reports in campaigns.items():
        history = iterate(
            likelihood_matrix(reports), stops=make_convergence_check(width)
        )
        for step in range(1, len(history)):
            change = compute_last_max_change(history[: step + 1])
            expected.append(
                (
                    campaign,
                    step,
                    len(reports),
                    change,
                    make_convergence_check(width)(change),
                )
            )
    with caplog.at_level(logging.INFO, "hushroute"):
        progress_rows = (
            recovery.em_live_progress(spark, data.path).orderBy("iteration").collect()
        )
    assert_same_rows([row[:5] for row in progress_rows], expected)

    records = [
        record for record in caplog.records if record.name.startswith("hushroute")
    ]
    start_records = records[: len(campaigns)]
    step_records = records[len(campaigns) :]
    assert all("at most 100 steps" in record.message for record in start_records)
    assert len(step_records) == len(progress_rows) and all(
        row.seconds > 0 for row in progress_rows
    )
    assert (
        step_records[0].created
        < progress_rows[-1].finished_at.timestamp() - progress_rows[-1].seconds
    )


def test_streamed_top_routes_match_batch_fit(spark, data, campaigns):
    expected = []
    for (campaign, width), reports in campaigns.items():
        theta = iterate(likelihood_matrix(reports))[-1]
        codes = data.codes[:width]
        rows = build_route_rows(codes, theta)
        ranked_indexes = enumerate(
            brute_force.get_top_route_indexes(theta, codes), start=1
        )
        expected += [(campaign, rank, *rows[index]) for rank, index in ranked_indexes]
    assert_same_rows(streams.stream_top_routes(spark, data.path), expected)


def test_online_estimates_sum_to_one_and_include_all_reports(spark, data, campaigns):
    result = streams.stream_online_em(spark, data.path).collect()
    for (campaign, width), reports in campaigns.items():
        rows = [row for row in result if row.campaign_id == campaign]
        assert len(rows) == width**2
        assert sum(row.theta for row in rows) == pytest.approx(1)
        assert all(
            0 < row.effective_reports <= row.reports == len(reports) for row in rows
        )


def test_epsilon_sweep_approximates_fits_on_expected_reports(spark):
    data = DataFolder.given("sf0.1")
    true_shares, trip_count = compute_true_shares(data)
    result = {
        row[:3]: row[3:] for row in recovery.epsilon_sweep(spark, data.path).collect()
    }
    assert len(result) == 4 * 25
    for epsilon in (1, 2, 3, 4):
        actual = np.array(
            [result[(epsilon, *route)] for route in all_routes(data.codes[:5])]
        )
        expected = brute_force.fit_on_expected_reports(
            true_shares, 0.5, math.exp(-epsilon)
        )
        assert actual[:, 0] == pytest.approx(true_shares)
        assert actual[:, 1].sum() == pytest.approx(1)
        assert_close_and_better_than_uniform(actual[:, 1], expected, trip_count)


def test_zone_count_sweep_uses_every_trip_and_error_grows_with_zone_count(spark, data):
    rows = sorted(recovery.zone_count_sweep(spark, data.path).collect())
    assert [(row.dest_size, row.runs) for row in rows] == [(5, 3), (15, 3), (25, 3)]
    for row in rows:
        sql = f"WITH {inputs_sql.trips(row.dest_size)} SELECT count(*) FROM trip_rows"
        assert [(row.trips,)] == data.rows(sql)
        assert row.total_variation_std > 0
        assert 0 <= row.top_overlap <= 10
    assert 0 < rows[0].total_variation < rows[2].total_variation < 1
