"""Queries that backfill a streaming job from a stored table and return the job's output.

The job is stopped and restarted from its checkpoint between input batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from hushroute.functions.draws import new_secret
from hushroute.queries.inputs import HUNDRED_STEPS, STUDY_MECHANISM, Inputs
from hushroute.session import make_scratch_path
from hushroute.sources.files import temporary_folder
from hushroute.streaming.budget import BudgetAlerts
from hushroute.streaming.estimates import LiveTopRoutes, OnlineRoutes
from hushroute.streaming.job import StreamJob
from hushroute.streaming.replay import replay
from hushroute.streaming.reports import DailyDepartures, LiveHistogram, ReportIntake
from hushroute.streaming.visits import LiveRoutes, PrivateVisits


def stream_report_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct accepted and quarantined device reports by date received."""
    inputs = Inputs(spark, data_dir)
    job = ReportIntake(
        spark, make_scratch_path(spark, "intake"), inputs.table("campaigns")
    )
    _replay_reports(inputs, job)
    return job.daily_counts()


def stream_report_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's noisy pair counts, updated after every micro-batch."""
    inputs = Inputs(spark, data_dir)
    job = LiveHistogram(
        spark, make_scratch_path(spark, "histogram"), inputs.table("campaigns")
    )
    _replay_reports(inputs, job)
    return job.counts.read()


def stream_zone_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily departures per zone from reports received within 24 hours of being sent."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_scratch_path(spark, "departures")
    job = DailyDepartures(
        spark, output_dir, inputs.table("campaigns"), inputs.zones, max_hours=24
    )
    _replay_reports(inputs, job)
    return job.estimates.read()


def stream_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top ten recovered routes, re-ranked after every micro-batch."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_scratch_path(spark, "top-routes")
    job = LiveTopRoutes(
        spark, output_dir, inputs.table("campaigns"), inputs.zones, HUNDRED_STEPS, k=10
    )
    _replay_reports(inputs, job)
    return job.ranking()


def stream_online_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's latest route distribution, using a one-week report half-life."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_scratch_path(spark, "online-routes")
    job = OnlineRoutes(spark, output_dir, inputs.table("campaigns"), inputs.zones)
    _replay_reports(inputs, job)
    return job.estimates()


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first report per taxi at which its cumulative privacy cost exceeds 100."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_scratch_path(spark, "budget")
    job = BudgetAlerts(spark, output_dir, inputs.table("campaigns"), allowance=100.0)
    _replay_reports(inputs, job)
    return job.alerts()


def stream_true_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true route probabilities from visits that arrive late and out of order."""
    inputs = Inputs(spark, data_dir)
    job = LiveRoutes(spark, make_scratch_path(spark, "live-routes"), inputs.zones)
    _replay_visits(inputs, job)
    return job.ledger.current()


def stream_private_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete visits with their zone perturbed at ingestion."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_scratch_path(spark, "private-visits")
    job = PrivateVisits(spark, output_dir, inputs.zones, STUDY_MECHANISM, new_secret())
    _replay_visits(inputs, job)
    return job.visits()


def _replay_reports(inputs: Inputs, job: StreamJob) -> None:
    with temporary_folder(inputs.spark, "report-feed") as source_dir:
        replay(
            inputs.table("device_reports"), unix_micros("received_at"), source_dir, job
        )


def _replay_visits(inputs: Inputs, job: StreamJob) -> None:
    with temporary_folder(inputs.spark, "visit-feed") as source_dir:
        replay(inputs.table("taxi_visits"), col("batch_no"), source_dir, job)
