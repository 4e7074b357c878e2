"""Queries that run the file-based jobs, writing to new subdirectories of the shared directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hushroute.operators.evaluation import recover_labelled
from hushroute.operators.likelihood import summarize_likelihoods
from hushroute.operators.routes import (
    ROUTE_COLUMNS,
    count_labelled_routes,
    build_origin_table,
)
from hushroute.operators.trips import encode_trips
from hushroute.plans import prepare, recover
from hushroute.plans.ingest import VisitStore
from hushroute.plans.resume import resume_recovery
from hushroute.plans.study import Study
from hushroute.queries.inputs import (
    HUNDRED_STEPS,
    NARROW,
    STUDY_MECHANISM,
    UNTIL_CONVERGED,
    WIDE,
    Inputs,
)
from hushroute.session import cached_on_disk, checkpoint_table, make_scratch_path
from hushroute.settings import StopRule
from hushroute.sources import schemas, stages, visit_files


def read_visits_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each data line of the raw visit files as a row, with malformed fields set to null."""
    with Inputs(spark, data_dir).visit_files() as raw_path:
        return checkpoint_table(visit_files.read_visits_csv(spark, raw_path))


def ingest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files into a validated table and count rows by file and validation status."""
    inputs = Inputs(spark, data_dir)
    store = VisitStore(spark, make_scratch_path(spark, "visit-store"))
    with inputs.visit_files() as raw_path:
        store.load(raw_path, inputs.zones)
    return store.accounts()


def read_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 15-zone noise stage as the jobs do, including malformed rows."""
    path = Inputs(spark, data_dir).noise_stage(WIDE)
    return stages.read_stage(spark, path, schemas.NOISE_STAGE, external=True)


def write_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned copy of the 15-zone noise stage, with its noise parameters as metadata."""
    reports = Inputs(spark, data_dir).study_rows(WIDE)
    return stages.write_stage(
        reports, make_scratch_path(spark, "noise"), settings=STUDY_MECHANISM.rates
    )


def stage_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the valid 5-zone reports through every stage format; each must be lossless."""
    reports = Inputs(spark, data_dir).study_rows(NARROW)
    output_dir = make_scratch_path(spark, "formats")
    with cached_on_disk(reports):
        dfs_by_format = {
            fmt: stages.write_stage(reports, f"{output_dir}/{fmt}", fmt)
            for fmt in stages.STAGE_FORMATS
        }
    tagged_dfs = [
        df.select(lit(fmt).alias("file_format"), "*")
        for fmt, df in dfs_by_format.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def export_result_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all 25 routes of the 5-zone study, without restricting the fit to observed routes."""
    inputs = Inputs(spark, data_dir)
    zones = inputs.zones.first(NARROW)
    comparison = recover_labelled(inputs.study_reports(NARROW), zones, UNTIL_CONVERGED)
    path = make_scratch_path(spark, "result")
    return stages.export_result_csv(encode_trips(comparison, zones), path, NARROW)


def true_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the true 15-zone route probabilities from the raw files."""
    inputs = Inputs(spark, data_dir)
    path = make_scratch_path(spark, "origin")
    with inputs.visit_files() as raw_path:
        return prepare.store_true_routes(spark, raw_path, path, inputs.zones, WIDE)


def private_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 15-zone trips from the raw files and store them with freshly perturbed endpoints."""
    inputs = Inputs(spark, data_dir)
    path = make_scratch_path(spark, "noise")
    with inputs.visit_files() as raw_path:
        return prepare.store_private_reports(
            spark, raw_path, path, inputs.zones, WIDE, STUDY_MECHANISM
        )


def likelihood_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the likelihood of each 5-zone noisy pair given each route."""
    noise_path = Inputs(spark, data_dir).noise_stage(NARROW)
    path = make_scratch_path(spark, "likelihood")
    return prepare.store_likelihood_table(
        spark, noise_path, path, STUDY_MECHANISM, external=True
    )


def likelihood_table_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 15-zone likelihood table (225 rows per noisy pair) and aggregate it by route."""
    noise_path = Inputs(spark, data_dir).noise_stage(WIDE)
    path = make_scratch_path(spark, "likelihood")
    likelihoods = prepare.store_likelihood_table(
        spark, noise_path, path, STUDY_MECHANISM, width=WIDE, external=True
    )
    return summarize_likelihoods(likelihoods)


def recover_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the observed routes of the 15-zone study and export them with the ground truth."""
    study_dir = _store_study(Inputs(spark, data_dir), WIDE)
    paths = [f"{study_dir}/{name}" for name in ("origin", "noise", "result")]
    return recover.recover_routes(spark, *paths, STUDY_MECHANISM, UNTIL_CONVERGED)


def recover_routes_at_first_large_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the 5-zone routes from three stage tables using the legacy stopping rule."""
    study_dir = _store_study(Inputs(spark, data_dir), NARROW)
    paths = [
        f"{study_dir}/{name}" for name in ("origin", "noise", "likelihood", "result")
    ]
    prepare.store_likelihood_table(spark, *paths[1:3], STUDY_MECHANISM)
    stop_rule = StopRule(max_steps=100, threshold=0.001, until="first_large_step")
    return recover.recover_routes_from_likelihoods(spark, *paths, stop_rule)


def route_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a 5-zone study from the raw files through the noise stage, then resume to completion."""
    inputs = Inputs(spark, data_dir)
    study_dir = make_scratch_path(spark, "study")
    settings = (inputs.zones, NARROW, STUDY_MECHANISM, HUNDRED_STEPS)
    with inputs.visit_files() as raw_path:
        study = Study(raw_path, study_dir, *settings, with_likelihoods=True)
        study.prepare(spark, through="noise")
        return study.run(spark)


def recover_routes_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-zone weights after stopping at iteration 40 and after resuming to 100."""
    inputs = Inputs(spark, data_dir)
    output_dir = make_scratch_path(spark, "resume")
    zones = inputs.zones.first(WIDE)
    job_args = (
        inputs.table("noisy_trips_wide"),
        f"{output_dir}/state",
        f"{output_dir}/estimate",
        zones,
    )
    # Checkpoint the first result because the second run overwrites the estimate table.
    partial_estimate = checkpoint_table(
        resume_recovery(*job_args, STUDY_MECHANISM, until_step=40)
    )
    final_estimate = resume_recovery(*job_args, STUDY_MECHANISM, until_step=100)
    return partial_estimate.withColumnRenamed("theta", "theta_at_stop").join(
        final_estimate, list(ROUTE_COLUMNS)
    )


def _store_study(inputs: Inputs, width: int) -> str:
    """Write a labelled study as ``noise`` and ``origin`` stages and return their directory."""
    study_dir = make_scratch_path(inputs.spark, "recovery")
    zones = inputs.zones.first(width)
    reports = inputs.study_rows(width)
    noise_stage = stages.write_stage(
        reports, f"{study_dir}/noise", settings=STUDY_MECHANISM.rates
    )
    stages.write_stage(
        build_origin_table(count_labelled_routes(noise_stage, zones), zones),
        f"{study_dir}/origin",
    )
    return study_dir
