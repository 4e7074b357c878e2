"""Command-line entry points for the batch jobs, streaming jobs and predefined queries."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hushroute.plans import prepare, recover
from hushroute.plans.ingest import VisitStore
from hushroute.plans.release import release_anonymous_reports
from hushroute.plans.resume import resume_recovery
from hushroute.plans.study import STAGES, Study
from hushroute.queries.catalog import all_queries
from hushroute.session import build_session
from hushroute.settings import Q_RULES, STOP_CONDITIONS, Mechanism, StopRule
from hushroute.sources import schemas
from hushroute.sources.stages import STAGE_FORMATS, read_stage, write_stage
from hushroute.streaming.budget import BudgetAlerts
from hushroute.streaming.estimates import LiveTopRoutes, OnlineRoutes
from hushroute.streaming.job import BATCH_BYTES, StreamJob, read_parquet_stream
from hushroute.streaming.reports import DailyDepartures, LiveHistogram, ReportIntake
from hushroute.streaming.visits import LiveRoutes, PrivateVisits
from hushroute.zones import SEOUL_DISTRICTS, Zones

_OPTIONS = {
    "visits": {
        "required": True,
        "help": "raw visit CSV files: a file, a folder or a pattern",
    },
    "origin": {"required": True, "help": "folder of the origin stage"},
    "noise": {"required": True, "help": "folder of the noise stage"},
    "likelihood": {"required": True, "help": "folder of the likelihood stage"},
    "store": {"required": True, "help": "folder of the validated visits"},
    "state": {"required": True, "help": "folder for the saved progress"},
    "output": {"required": True, "help": "folder for the result"},
    "zones": {
        "nargs": "+",
        "default": SEOUL_DISTRICTS,
        "metavar": "CODE",
        "help": "the ordered zone list (default: the districts of Seoul)",
    },
    "dest-size": {
        "type": int,
        "required": True,
        "help": "how many of the zones to use",
    },
    "epsilon": {
        "type": float,
        "default": Mechanism.epsilon,
        "help": "budget per endpoint",
    },
    "p": {
        "type": float,
        "default": Mechanism.p,
        "help": "chance that the true bit is set",
    },
    "q-rule": {
        "choices": Q_RULES,
        "default": Mechanism.q_rule,
        "help": "how epsilon gives q",
    },
    "max-steps": {
        "type": int,
        "default": StopRule.max_steps,
        "help": "most steps to take",
    },
    "threshold": {
        "type": float,
        "default": StopRule.threshold,
        "help": "size of a large step",
    },
    "until": {
        "choices": STOP_CONDITIONS,
        "default": StopRule.until,
        "help": "when to stop early",
    },
    "through": {"choices": STAGES, "help": "stop after this stage"},
    "with-likelihoods": {
        "action": "store_true",
        "help": "also store the likelihood stage",
    },
    "external": {
        "action": "store_true",
        "help": "accept input stages that have no marker",
    },
    "batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "input per micro-batch",
    },
    "inbox": {"required": True, "help": "folder in which new Parquet files arrive"},
    "every": {
        "help": 'keep running, with a batch at this interval, such as "5 minutes"'
    },
    "campaigns": {
        "required": True,
        "help": "Parquet table of the campaigns' noise settings",
    },
    "allowance": {
        "type": float,
        "default": 100.0,
        "help": "budget that a taxi may spend",
    },
    "secret-file": {
        "required": True,
        "type": Path,
        "help": "local file with the noise secret",
    },
    "name": {"required": True, "choices": sorted(all_queries()), "metavar": "QUERY"},
    "data": {"required": True, "help": "folder of the input tables"},
    "format": {
        "choices": STAGE_FORMATS,
        "default": "parquet",
        "help": "format of the stages",
    },
}
_ZONE_OPTIONS = ("zones", "dest-size")
_NOISE_OPTIONS = ("epsilon", "p", "q-rule")
_STOP_OPTIONS = ("max-steps", "threshold", "until")
_STAGE_OPTIONS = ("format", "external")
_STUDY_OPTIONS = ("through", "with-likelihoods", "format")
_STREAM_OPTIONS = ("inbox", "output", "every", "batch-bytes")
_REPORT_OPTIONS = (*_STREAM_OPTIONS, "campaigns")


def _run_true_routes(spark: SparkSession, args: Namespace) -> None:
    """Compute and write the true route probabilities from raw visit files."""
    zones = Zones(args.zones)
    prepare.store_true_routes(
        spark, args.visits, args.origin, zones, args.dest_size, args.format
    )


def _run_private_reports(spark: SparkSession, args: Namespace) -> None:
    """Extract trips from raw visit files and write them with perturbed endpoints."""
    zones = Zones(args.zones)
    mechanism = _mechanism(args)
    prepare.store_private_reports(
        spark, args.visits, args.noise, zones, args.dest_size, mechanism, args.format
    )


def _run_likelihood_table(spark: SparkSession, args: Namespace) -> None:
    """Write the likelihood of every noisy pair under every route."""
    prepare.store_likelihood_table(
        spark,
        args.noise,
        args.likelihood,
        _mechanism(args),
        args.format,
        external=args.external,
    )


def _run_recover(spark: SparkSession, args: Namespace) -> None:
    """Recover the routes from the origin and noise stages, and export them."""
    paths = (args.origin, args.noise, args.output)
    stop_rule = _build_stop_rule(args)
    recover.recover_routes(
        spark, *paths, _mechanism(args), stop_rule, args.format, args.external
    )


def _run_recover_from_likelihoods(spark: SparkSession, args: Namespace) -> None:
    """Recover the routes from the origin, noise and likelihood stages, and export them."""
    paths = (args.origin, args.noise, args.likelihood, args.output)
    stop_rule = _build_stop_rule(args)
    recover.recover_routes_from_likelihoods(
        spark, *paths, stop_rule, args.format, args.external
    )


def _run_resume(spark: SparkSession, args: Namespace) -> None:
    """Recover all routes without ground truth, resuming from saved state."""
    reports = read_stage(
        spark, args.noise, schemas.NOISE_STAGE, args.format, args.external
    )
    zones = Zones(args.zones).first(args.dest_size)
    resume_recovery(
        reports, args.state, args.output, zones, _mechanism(args), args.max_steps
    )


def _run_study(spark: SparkSession, args: Namespace) -> None:
    """Run or restart a full study, from raw visit files to the exported routes."""
    settings = (
        Zones(args.zones),
        args.dest_size,
        _mechanism(args),
        _build_stop_rule(args),
        args.format,
    )
    study = Study(args.visits, args.output, *settings, args.with_likelihoods)
    if args.through:
        study.prepare(spark, args.through)
    else:
        study.run(spark)


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load raw visit files into the store of validated visits."""
    VisitStore(spark, args.store).load(args.visits, Zones(args.zones))


def _run_release(spark: SparkSession, args: Namespace) -> None:
    """Publish trips from the validated visits as anonymous noisy pairs."""
    visits = VisitStore(spark, args.store).visits()
    zones = Zones(args.zones).first(args.dest_size)
    release_anonymous_reports(visits, args.output, zones, _mechanism(args), args.format)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result."""
    write_stage(all_queries()[args.name](spark, args.data), args.output, args.format)


def _run_stream_intake(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and store incoming device reports, and quarantine invalid ones."""
    _run_streaming_job(ReportIntake(spark, args.output, _campaigns(spark, args)), args)


def _run_stream_histogram(spark: SparkSession, args: Namespace) -> None:
    """Maintain running counts of noisy pairs per campaign."""
    _run_streaming_job(LiveHistogram(spark, args.output, _campaigns(spark, args)), args)


def _run_stream_departures(spark: SparkSession, args: Namespace) -> None:
    """Maintain the estimated departures per day and zone."""
    _run_streaming_job(
        DailyDepartures(spark, args.output, _campaigns(spark, args), Zones(args.zones)),
        args,
    )


def _run_stream_top_routes(spark: SparkSession, args: Namespace) -> None:
    """Maintain the top ten recovered routes per campaign."""
    _run_streaming_job(
        LiveTopRoutes(spark, args.output, _campaigns(spark, args), Zones(args.zones)),
        args,
    )


def _run_stream_online_routes(spark: SparkSession, args: Namespace) -> None:
    """Track route drift per campaign, decaying the weight of old reports."""
    _run_streaming_job(
        OnlineRoutes(spark, args.output, _campaigns(spark, args), Zones(args.zones)),
        args,
    )


def _run_stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Write an alert when a taxi exceeds its privacy budget."""
    _run_streaming_job(
        BudgetAlerts(spark, args.output, _campaigns(spark, args), args.allowance), args
    )


def _run_stream_true_routes(spark: SparkSession, args: Namespace) -> None:
    """Update the true route table as visits arrive."""
    _run_streaming_job(
        LiveRoutes(spark, args.output, Zones(args.zones)),
        args,
        schemas.DELIVERED_VISITS,
    )


def _run_stream_private_visits(spark: SparkSession, args: Namespace) -> None:
    """Perturb the zones of incoming visits."""
    secret = args.secret_file.read_text().strip()
    job = PrivateVisits(spark, args.output, Zones(args.zones), _mechanism(args), secret)
    _run_streaming_job(job, args, schemas.DELIVERED_VISITS)


_JOBS = {
    "true-routes": (_run_true_routes, ("visits", "origin", *_ZONE_OPTIONS, "format")),
    "private-reports": (
        _run_private_reports,
        ("visits", "noise", *_ZONE_OPTIONS, *_NOISE_OPTIONS, "format"),
    ),
    "likelihood-table": (
        _run_likelihood_table,
        ("noise", "likelihood", *_NOISE_OPTIONS, *_STAGE_OPTIONS),
    ),
    "recover": (
        _run_recover,
        ("origin", "noise", "output", *_NOISE_OPTIONS, *_STOP_OPTIONS, *_STAGE_OPTIONS),
    ),
    "recover-from-likelihoods": (
        _run_recover_from_likelihoods,
        ("origin", "noise", "likelihood", "output", *_STOP_OPTIONS, *_STAGE_OPTIONS),
    ),
    "resume": (
        _run_resume,
        (
            "noise",
            "state",
            "output",
            *_ZONE_OPTIONS,
            *_NOISE_OPTIONS,
            "max-steps",
            *_STAGE_OPTIONS,
        ),
    ),
    "study": (
        _run_study,
        (
            "visits",
            "output",
            *_ZONE_OPTIONS,
            *_NOISE_OPTIONS,
            *_STOP_OPTIONS,
            *_STUDY_OPTIONS,
        ),
    ),
    "ingest": (_run_ingest, ("visits", "store", "zones")),
    "release": (
        _run_release,
        ("store", "output", *_ZONE_OPTIONS, *_NOISE_OPTIONS, "format"),
    ),
    "query": (_run_query, ("name", "data", "output", "format")),
    "stream-intake": (_run_stream_intake, _REPORT_OPTIONS),
    "stream-histogram": (_run_stream_histogram, _REPORT_OPTIONS),
    "stream-departures": (_run_stream_departures, (*_REPORT_OPTIONS, "zones")),
    "stream-top-routes": (_run_stream_top_routes, (*_REPORT_OPTIONS, "zones")),
    "stream-online-routes": (_run_stream_online_routes, (*_REPORT_OPTIONS, "zones")),
    "stream-alerts": (_run_stream_alerts, (*_REPORT_OPTIONS, "allowance")),
    "stream-true-routes": (_run_stream_true_routes, (*_STREAM_OPTIONS, "zones")),
    "stream-private-visits": (
        _run_stream_private_visits,
        (*_STREAM_OPTIONS, "secret-file", "zones", *_NOISE_OPTIONS),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="hushroute", description="Private route analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (handler, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        for option in options:
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hushroute").setLevel(logging.INFO)
    args.run(build_session(f"hushroute {args.job}"), args)


def _run_streaming_job(
    job: StreamJob, args: Namespace, schema: str = schemas.DEVICE_REPORTS
) -> None:
    stream = read_parquet_stream(job.spark, args.inbox, schema, args.batch_bytes)
    if args.every:
        job.start(stream, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream)
        job.settle()


def _campaigns(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.CAMPAIGNS).parquet(args.campaigns)


def _mechanism(args: Namespace) -> Mechanism:
    return Mechanism(args.epsilon, args.p, args.q_rule)


def _build_stop_rule(args: Namespace) -> StopRule:
    return StopRule(args.max_steps, args.threshold, args.until)
