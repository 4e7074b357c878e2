"""Run a study as one restartable pipeline: ground truth, noise, likelihoods and recovery."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hushroute.plans.prepare import (
    store_likelihood_table,
    trips_of_files,
    write_noise_stage,
    write_origin_stage,
)
from hushroute.plans.recover import recover_routes
from hushroute.settings import Mechanism, StopRule
from hushroute.sources import files
from hushroute.sources.stages import check_format, read_stage_settings
from hushroute.zones import Zones

log = logging.getLogger(__name__)

STAGES = ("origin", "noise", "likelihood")


@dataclass(frozen=True)
class Study:
    """A study's parameters and the output directory for its stages.

    Reruns skip completed stages, so stored noise is never regenerated, and rebuild incomplete
    ones. A directory initialized with different inputs or noise settings is rejected.

    Recovery does not read the likelihood stage, which has a row per noisy pair and route. It is
    built only if ``with_likelihoods`` is set or ``prepare`` is run through that stage.
    """

    visits_path: str
    folder: str
    zones: Zones
    zone_count: int
    mechanism: Mechanism = Mechanism()
    stop: StopRule = StopRule()
    fmt: str = "parquet"
    with_likelihoods: bool = False

    def __post_init__(self) -> None:
        self.zones.first(self.zone_count)
        self.mechanism.require_signal()
        check_format(self.fmt)

    def path(self, stage: str) -> str:
        """Return the directory for one of ``STAGES``, or for ``result``."""
        return f"{self.folder}/{stage}"

    def prepare(self, spark: SparkSession, through: str = STAGES[-1]) -> None:
        """Build any incomplete stages up to and including ``through``."""
        if through not in STAGES:
            raise ValueError(f"the stage must be one of {STAGES}, not {through!r}")
        files.bind_folder_parameters(spark, self.folder, self._parameters())
        requested = STAGES[: STAGES.index(through) + 1]
        missing = {
            stage
            for stage in requested
            if read_stage_settings(spark, self.path(stage)) is None
        }
        log.info(
            "finished stages: %s",
            [stage for stage in requested if stage not in missing],
        )
        if missing & {"origin", "noise"}:
            self._store_trips(spark, missing)
        if "likelihood" in requested and missing & {"noise", "likelihood"}:
            paths = (self.path("noise"), self.path("likelihood"))
            store_likelihood_table(
                spark, *paths, self.mechanism, self.fmt, self.zone_count
            )

    def run(self, spark: SparkSession) -> DataFrame:
        """Build any incomplete stages, recover the routes, and export and return the result."""
        self.prepare(spark, "likelihood" if self.with_likelihoods else "noise")
        paths = [self.path(name) for name in ("origin", "noise", "result")]
        return recover_routes(spark, *paths, self.mechanism, self.stop, self.fmt)

    def _store_trips(self, spark: SparkSession, stages: set[str]) -> None:
        """Extract trips once and write the origin stage, noise stage or both, as requested."""
        zones = self.zones.first(self.zone_count)
        with trips_of_files(spark, self.visits_path, zones) as extracted, files.spooled(
            extracted
        ) as trips:
            if "origin" in stages:
                write_origin_stage(trips, self.path("origin"), zones, self.fmt)
            if "noise" in stages:
                write_noise_stage(
                    trips, self.path("noise"), zones, self.mechanism, self.fmt
                )

    def _parameters(self) -> dict:
        """Return the parameters the stages depend on. The stop rule is excluded and may change."""
        return {
            "visits_path": self.visits_path,
            "zones": list(self.zones.first(self.zone_count).codes),
            "format": self.fmt,
            **self.mechanism.rates,
        }
