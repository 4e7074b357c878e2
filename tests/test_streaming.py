"""Tests that streaming jobs handle late duplicates, empty batches and batch replay after a crash."""

import math
from datetime import datetime, timedelta, timezone
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, unix_micros

from hushroute import Mechanism, Zones
from hushroute.bounded import create_local_df
from hushroute.operators.em_fit import fit_routes
from hushroute.queries import streams_sql, trips_sql
from hushroute.queries.inputs import Inputs
from hushroute.sources import files, schemas
from hushroute.streaming import estimates
from hushroute.streaming.budget import BudgetAlerts
from hushroute.streaming.estimates import LiveTopRoutes, OnlineRoutes
from hushroute.streaming.job import read_parquet_stream
from hushroute.streaming.replay import replay
from hushroute.streaming.reports import DailyDepartures, LiveHistogram, ReportIntake
from hushroute.streaming.visits import LiveRoutes, PrivateVisits
from tests.brute_force import iterate, likelihood_matrix
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_stage_metrics,
    get_stream_stage_metrics,
)

REPORT_JOBS = {
    "intake": (ReportIntake, ReportIntake.daily_counts, streams_sql.DAILY_INTAKE),
    "histogram": (
        LiveHistogram,
        lambda job: job.counts.read(),
        streams_sql.CAMPAIGN_HISTOGRAMS,
    ),
    "departures": (
        DailyDepartures,
        lambda job: job.estimates.read(),
        streams_sql.DAILY_DEPARTURES,
    ),
    "alerts": (BudgetAlerts, BudgetAlerts.alerts, streams_sql.BUDGET_ALERTS),
}


def deliver(df, input_dir):
    """Append the DataFrame to the input directory and return a stream over all its files."""
    df.coalesce(1).write.mode("append").parquet(str(input_dir))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(input_dir))


def crash_after_first_table(job, stream, monkeypatch):
    """Inject a failure after a batch writes its first output table but before the batch commits."""
    write_json = files.write_json

    def write_then_fail(spark, path, content):
        write_json(spark, path, content)
        if path.endswith("_finished.json"):
            raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_json", write_then_fail)
        job.catch_up(stream)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_crash_and_late_duplicates_do_not_change_results(
    spark, built_tables, tmp_path, monkeypatch, name
):
    job_cls, read_output, sql = REPORT_JOBS[name]
    inputs = Inputs(spark, built_tables.path)
    extra_args = [inputs.zones] if job_cls is DailyDepartures else []
    job = job_cls(spark, str(tmp_path / "job"), inputs.table("campaigns"), *extra_args)
    reports_df = inputs.table("device_reports")
    input_dir = tmp_path / "inbox"

    job.catch_up(deliver(reports_df.where("received_at < '2025-03-05'"), input_dir))
    stream = deliver(reports_df, input_dir)
    crash_after_first_table(job, stream, monkeypatch)
    job.catch_up(stream)
    job.catch_up(deliver(reports_df, input_dir))
    assert built_tables.rows(sql)
    assert_same_rows(read_output(job), built_tables.rows(sql))


@pytest.mark.parametrize(
    "kind", [OnlineRoutes, *(job_cls for job_cls, *_ in REPORT_JOBS.values())]
)
def test_only_one_stage_per_batch_reports_state_store_metrics(spark, tmp_path, kind):
    now = datetime(2025, 3, 3, tzinfo=timezone.utc)
    rows = [(report_id, 1, "T", now, now, "10", "01") for report_id in range(40)]
    campaigns_df = create_local_df(spark, [(1, 2, 1.0, 0.5)], schemas.CAMPAIGNS)
    extra_args = [Zones(("a", "b"))] if kind in (OnlineRoutes, DailyDepartures) else []
    job = kind(spark, str(tmp_path / "job"), campaigns_df, *extra_args)
    stream = deliver(
        create_local_df(spark, rows, schemas.DEVICE_REPORTS), tmp_path / "inbox"
    )
    query = job.start(stream, availableNow=True)
    query.awaitTermination()

    # A task result exceeds 10 kB only when it includes state store metrics.
    stages = get_stream_stage_metrics(spark, query)
    assert sum(stage.resultSize() > 10_000 * stage.numTasks() for stage in stages) == 1
    assert query.lastProgress.stateOperators[0].numRowsUpdated == len(rows)


def test_live_routes_handle_out_of_order_visits_and_crash(
    spark, built_tables, tmp_path, monkeypatch
):
    inputs = Inputs(spark, built_tables.path)
    job = LiveRoutes(spark, str(tmp_path / "job"), inputs.zones)
    visits_df = inputs.table("taxi_visits")
    is_late_in_week = (col("day_no") > 3).eqNullSafe(True)
    job.catch_up(deliver(visits_df.where(is_late_in_week), tmp_path / "inbox"))
    stream = deliver(visits_df.where(~is_late_in_week), tmp_path / "inbox")
    crash_after_first_table(job, stream, monkeypatch)
    job.catch_up(stream)
    assert_same_rows(
        job.ledger.current(), built_tables.rows(trips_sql.ROUTE_PROBABILITIES)
    )


def test_reprocessed_visits_get_the_same_noise(spark, tmp_path):
    duplicate_rows = [("T", 1, 1, None, "1111", None, None, None, 1)] * 200
    stream = deliver(
        create_local_df(spark, duplicate_rows, schemas.DELIVERED_VISITS),
        tmp_path / "inbox",
    )

    def run_job(job_dir):
        # Dummy secret for testing only.
        job = PrivateVisits(
            spark, str(tmp_path / job_dir), Zones(), Mechanism(), "same secret"
        )
        job.catch_up(stream)
        return collect_rows(job.visits())

    first_run_rows = run_job("job")
    assert len(set(first_run_rows)) > 195
    assert_same_rows(run_job("job"), first_run_rows)
    assert_same_rows(run_job("job that lost its checkpoint"), first_run_rows)
    assert "dest" not in spark.read.parquet(str(tmp_path / "job" / "visits")).columns


def test_restart_with_changed_parameters_or_secret_is_rejected(spark, tmp_path):
    campaigns_df = create_local_df(spark, [], schemas.CAMPAIGNS)
    zones = Zones()
    fewer_zones = Zones().first(5)
    # Dummy secrets for testing only.
    for job_cls, original_args, *arg_variants in [
        (
            PrivateVisits,
            (zones, Mechanism(), "first secret"),
            (fewer_zones, Mechanism(), "first secret"),
            (zones, Mechanism(epsilon=2.0), "first secret"),
            (zones, Mechanism(), "second secret"),
        ),
        (
            DailyDepartures,
            (campaigns_df, zones),
            (campaigns_df, fewer_zones),
            (campaigns_df, zones, 12),
        ),
        (OnlineRoutes, (campaigns_df, zones), (campaigns_df, zones, timedelta(days=1))),
        (BudgetAlerts, (campaigns_df,), (campaigns_df, 50.0)),
    ]:
        job_dir = tmp_path / job_cls.__name__
        job_cls(spark, str(job_dir), *original_args)
        job_cls(spark, str(job_dir), *original_args)
        assert "first secret" not in (job_dir / "_parameters.json").read_text()
        for changed_args in arg_variants:
            with pytest.raises(ValueError, match="other parameters"):
                job_cls(spark, str(job_dir), *changed_args)


def test_backlog_is_processed_in_multiple_batches_without_data_loss(
    spark, built_tables, tmp_path
):
    inputs = Inputs(spark, built_tables.path)
    input_dir = str(tmp_path / "inbox")
    inputs.table("device_reports").repartition(3).write.parquet(input_dir)
    job = LiveHistogram(spark, str(tmp_path / "job"), inputs.table("campaigns"))
    job.catch_up(
        read_parquet_stream(spark, input_dir, schemas.DEVICE_REPORTS, batch_bytes=1)
    )
    assert job.counts.last() == 2
    assert_same_rows(
        job.counts.read(), built_tables.rows(streams_sql.CAMPAIGN_HISTOGRAMS)
    )


def test_only_campaigns_with_new_reports_are_refitted(spark, tmp_path, monkeypatch):
    def spy_fit_routes(histogram, stop, by, start):
        fit_calls.append(
            ({row.campaign_id for row in histogram.collect()}, stop.max_steps)
        )
        return fit_routes(histogram, stop, by, start)

    def ingest_reports(*campaign_ids):
        rows = [
            (next(report_ids), campaign_id, "T", None, None, "10", "01")
            for campaign_id in campaign_ids
        ]
        job.catch_up(
            deliver(
                create_local_df(spark, rows, schemas.DEVICE_REPORTS), tmp_path / "inbox"
            )
        )

    def get_top_weights():
        return dict(
            job.ranking()
            .where("route_rank = 1")
            .select("campaign_id", "theta")
            .collect()
        )

    fit_calls, report_ids = [], count()
    monkeypatch.setattr(estimates, "fit_routes", spy_fit_routes)
    campaigns_df = create_local_df(
        spark, [(1, 2, 1.0, 0.5), (2, 2, 1.0, 0.5)], schemas.CAMPAIGNS
    )
    job = LiveTopRoutes(
        spark, str(tmp_path / "job"), campaigns_df, Zones(("a", "b")), running_steps=2
    )
    expected_by_step = [
        weights.max() for weights in iterate(likelihood_matrix([("10", "01")]))
    ]

    ingest_reports(1, 2)
    ingest_reports(2)
    assert get_top_weights() == pytest.approx(
        {1: expected_by_step[2], 2: expected_by_step[4]}
    )
    job.settle()
    ingest_reports(1)
    job.settle()
    job.settle()
    assert get_top_weights() == pytest.approx(
        {1: expected_by_step[100], 2: expected_by_step[100]}
    )
    assert fit_calls == [({1, 2}, 2), ({2}, 2), ({1, 2}, 100), ({1}, 2), ({1}, 100)]


@pytest.mark.parametrize("deliveries", [1, 3])
def test_online_estimates_track_route_distribution_shift(spark, tmp_path, deliveries):
    monday = datetime(2025, 3, 3, tzinfo=timezone.utc)
    weekly_routes = [("10", "01"), ("01", "10"), ("01", "10")]
    rows = [
        (week * 100 + index, 1, "T", None, monday + timedelta(weeks=week), *route)
        for week, route in enumerate(weekly_routes)
        for index in range(100)
    ]
    campaigns_df = create_local_df(
        spark, [(1, 2, math.log(100), 0.99)], schemas.CAMPAIGNS
    )
    job = OnlineRoutes(spark, str(tmp_path / "job"), campaigns_df, Zones(("a", "b")))
    reports_df = create_local_df(spark, rows, schemas.DEVICE_REPORTS)
    replay(
        reports_df, unix_micros("received_at"), str(tmp_path / "feed"), job, deliveries
    )

    estimates_by_route = {
        (row.start_zone, row.end_zone): row for row in job.estimates().collect()
    }
    assert estimates_by_route["a", "b"].effective_reports == pytest.approx(
        25 + 50 + 100
    )
    # In a joint fit, each route gets a small posterior weight from the other's reports.
    tolerance = {"abs": 1e-6} if deliveries == 1 else {}
    assert estimates_by_route["a", "b"].theta == pytest.approx(25 / 175, **tolerance)
    assert estimates_by_route["b", "a"].theta == pytest.approx(150 / 175, **tolerance)


def test_replay_splits_input_into_deliveries_without_buffering_rows(spark, tmp_path):
    job = SimpleNamespace(catch_up=lambda stream: None, settle=lambda: None)
    stages = get_stage_metrics(
        spark, lambda: replay(spark.range(9), col("id"), str(tmp_path), job)
    )
    assert {
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    } == {0}
    deliveries = [
        collect_rows(spark.read.parquet(f"{tmp_path}/inbox/delivery-{n}"))
        for n in range(3)
    ]
    assert [row for delivery in deliveries for row in sorted(delivery)] == [
        (n,) for n in range(9)
    ]
