"""Input table readers and settings shared by the queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hushroute.operators.reports import (
    get_accepted_reports,
    filter_valid_reports,
    with_mechanism,
)
from hushroute.operators.routes import route_counts
from hushroute.operators.trips import extract_weighted_trips
from hushroute.settings import Mechanism, StopRule
from hushroute.sources.files import temporary_folder
from hushroute.sources.tables import read_table, read_zones, table_path
from hushroute.sources.visit_files import restore_visit_files
from hushroute.zones import Zones

# Zone counts of the two stored studies, and the noise mechanism used for both.
NARROW, WIDE = 5, 15
STUDY_MECHANISM = Mechanism(epsilon=1.0, p=0.5)
_NOISE_TABLES = {NARROW: "noisy_trips", WIDE: "noisy_trips_wide"}

STUDY_SIZES = (NARROW, WIDE, 25)
UNTIL_CONVERGED = StopRule(max_steps=100, threshold=0.001)
HUNDRED_STEPS = StopRule.exactly(100)


@dataclass
class Inputs:
    """Reader for the input tables in a data directory."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def zones(self) -> Zones:
        """The full zone list."""
        return read_zones(self.spark, self.data_dir)

    def table(self, name: str) -> DataFrame:
        """Read a table by name, without transformations."""
        return read_table(self.spark, self.data_dir, name)

    def route_counts(self) -> DataFrame:
        """Return the ground-truth trip count per route across all zones."""
        return route_counts(
            extract_weighted_trips(self.table("taxi_visits"), self.zones)
        )

    @contextmanager
    def visit_files(self) -> Iterator[str]:
        """Restore the archived raw visit files to a temporary directory and yield its path."""
        with temporary_folder(self.spark, "visit-files") as path:
            restore_visit_files(self.table("visit_lines"), path)
            yield path

    def noise_stage(self, width: int) -> str:
        """Return the noise stage path of the stored study with the given width."""
        return table_path(self.data_dir, _NOISE_TABLES[width])

    def study_rows(self, width: int) -> DataFrame:
        """Return the valid rows of the stored study with the given width."""
        return filter_valid_reports(self.table(_NOISE_TABLES[width]), width)

    def study_reports(self, width: int) -> DataFrame:
        """Return ``study_rows`` with the bit probabilities used to perturb them."""
        return with_mechanism(self.study_rows(width), STUDY_MECHANISM)

    def device_reports(self, *columns: str) -> DataFrame:
        """Return valid, deduplicated device reports with campaign settings and ``columns``."""
        return get_accepted_reports(
            self.table("device_reports"), self.table("campaigns"), *columns
        )
