"""Long-running route recovery that checkpoints its state so that a later run can resume it."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hushroute.operators.em_fit import RouteFitter
from hushroute.operators.estimates import (
    fits_to_route_estimates,
    create_initial_weights,
)
from hushroute.operators.reports import (
    NOISY_PAIR_COLUMNS,
    build_report_histogram,
    filter_valid_reports,
    with_mechanism,
)
from hushroute.operators.routes import ROUTE_COLUMNS
from hushroute.settings import Mechanism, StopRule
from hushroute.sources import files
from hushroute.sources.stages import write_stage
from hushroute.zones import Zones

log = logging.getLogger(__name__)


def resume_recovery(
    reports: DataFrame,
    state_path: str,
    estimate_path: str,
    zones: Zones,
    mechanism: Mechanism = Mechanism(),
    until_step: int = 100,
    save_every: int = 20,
) -> DataFrame:
    """Fit all routes up to step ``until_step``, resuming from the latest complete checkpoint.

    Overwrites and returns the estimate table, which matches that of an uninterrupted run.
    Raises ``ValueError`` if the checkpoint is for different zones, bit probabilities or reports.
    """
    mechanism.require_signal()
    spark = reports.sparkSession
    reports = filter_valid_reports(reports, len(zones))
    parameters = {
        "zones": list(zones.codes),
        **mechanism.rates,
        **_compute_fingerprint(reports),
    }
    if not parameters["reports"]:
        raise ValueError(f"there are no usable reports of width {len(zones)}")

    step, theta = _load_latest_state(spark, state_path, parameters)
    if step > until_step:
        raise ValueError(f"the state in {state_path} is already at step {step}")
    log.info("continuing after step %d, up to step %d", step, until_step)
    if step < until_step:
        fitter = RouteFitter(with_mechanism(build_report_histogram(reports), mechanism))
        while step < until_step:
            num_steps = min(save_every, until_step - step)
            (fit,) = fitter.fit(
                StopRule.exactly(num_steps), create_initial_weights(spark, theta)
            ).collect()
            step = step + num_steps
            theta = np.reshape(fit.theta, theta.shape)
            state = {"step": step, "parameters": parameters, "theta": theta.tolist()}
            files.write_json(spark, f"{state_path}/step-{step:09d}.json", state)

    estimate = fits_to_route_estimates(
        create_initial_weights(spark, theta), zones
    ).select(*ROUTE_COLUMNS, "theta")
    return write_stage(estimate, estimate_path, settings={"step": step, **parameters})


def _compute_fingerprint(reports: DataFrame) -> dict:
    """Return the report count and an order-independent checksum."""
    checksum = F.sum(F.hash(*NOISY_PAIR_COLUMNS).cast("decimal(10, 0)")).cast("string")
    return (
        reports.agg(count("*").alias("reports"), checksum.alias("checksum"))
        .first()
        .asDict()
    )


def _load_latest_state(
    spark: SparkSession, state_path: str, parameters: dict
) -> tuple[int, np.ndarray]:
    """Load the latest complete checkpoint, falling back to uniform weights at step 0."""
    for path in reversed(files.matching(spark, f"{state_path}/step-*.json")):
        state = files.read_json(spark, path)
        if state is None:
            continue
        if state["parameters"] != parameters:
            raise ValueError(
                f"the state in {path} was saved with other parameters or reports"
            )
        return state["step"], np.array(state["theta"])
    width = len(parameters["zones"])
    return 0, np.full((width, width), 1 / width**2)
