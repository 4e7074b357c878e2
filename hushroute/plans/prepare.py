"""Preprocessing jobs that write the ground-truth route, noisy report and likelihood stages."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hushroute.functions.draws import new_secret
from hushroute.operators.likelihood import likelihood_table
from hushroute.operators.perturb import perturb_trips
from hushroute.operators.reports import (
    NOISY_PAIR_COLUMNS,
    ReportProfile,
    profile_reports,
    filter_valid_reports,
)
from hushroute.operators.routes import build_origin_table, route_counts
from hushroute.operators.timelines import explode_copies
from hushroute.operators.trips import TRIP_COLUMNS, extract_weighted_trips
from hushroute.settings import Mechanism
from hushroute.sources import schemas
from hushroute.sources.files import spooled
from hushroute.sources.stages import (
    check_format,
    read_stage,
    read_stage_settings,
    write_stage,
)
from hushroute.sources.visit_files import read_visits_csv
from hushroute.zones import Zones

log = logging.getLogger(__name__)


def store_true_routes(
    spark: SparkSession,
    visits_path: str,
    origin_path: str,
    zones: Zones,
    zone_count: int,
    fmt: str = "parquet",
) -> DataFrame:
    """Write the origin stage from raw visit files: each observed route's share of all trips."""
    zones = zones.first(zone_count)
    check_format(fmt)
    with trips_of_files(spark, visits_path, zones) as trips:
        return write_origin_stage(trips, origin_path, zones, fmt)


def store_private_reports(
    spark: SparkSession,
    visits_path: str,
    noise_path: str,
    zones: Zones,
    zone_count: int,
    mechanism: Mechanism = Mechanism(),
    fmt: str = "parquet",
    secret: str | None = None,
) -> DataFrame:
    """Write the noise stage from raw visit files: each trip with its perturbed endpoints.

    The stage retains IDs and true zones for evaluation; to publish reports, use
    ``release_anonymous_reports``. Without a ``secret``, each run generates new noise.
    """
    zones = zones.first(zone_count)
    check_format(fmt)
    with trips_of_files(spark, visits_path, zones) as trips:
        return write_noise_stage(trips, noise_path, zones, mechanism, fmt, secret)


def store_likelihood_table(
    spark: SparkSession,
    noise_path: str,
    likelihood_path: str,
    mechanism: Mechanism = Mechanism(),
    fmt: str = "parquet",
    width: int | None = None,
    external: bool = False,
) -> DataFrame:
    """Write the likelihood of each distinct noisy pair in a noise stage, given each route.

    ``width`` defaults to the most common bit string length. For ``external``, see
    ``read_stage``.
    """
    reports, profile = read_valid_reports(
        spark, noise_path, mechanism, fmt, width, external
    )
    likelihoods = likelihood_table(reports, profile.width, mechanism)
    settings = {
        "width": profile.width,
        "rejected_rows": profile.rejected,
        **mechanism.rates,
    }
    return write_stage(likelihoods, likelihood_path, fmt, settings, statistics=False)


def read_valid_reports(
    spark: SparkSession,
    noise_path: str,
    mechanism: Mechanism | None,
    fmt: str = "parquet",
    width: int | None = None,
    external: bool = False,
) -> tuple[DataFrame, ReportProfile]:
    """Return a noise stage's valid rows and its profile, and log the rejected row count.

    Raises ``ValueError`` if the bit probabilities in the stage metadata differ from those of
    ``mechanism``, because the likelihoods would be silently wrong.
    """
    reports = read_stage(spark, noise_path, schemas.NOISE_STAGE, fmt, external)
    stored_settings = read_stage_settings(spark, noise_path) or {}
    for name, rate in (mechanism.rates if mechanism else {}).items():
        if not math.isclose(stored_settings.get(name, rate), rate):
            raise ValueError(
                f"{noise_path} was noised with {name}={stored_settings[name]}, not {rate}"
            )
    profile = profile_reports(reports, width)
    log.info(
        "%s: width %d, %d usable reports, %d rows rejected",
        noise_path,
        profile.width,
        profile.usable,
        profile.rejected,
    )
    return filter_valid_reports(reports, profile.width), profile


@contextmanager
def trips_of_files(spark: SparkSession, path: str, zones: Zones) -> Iterator[DataFrame]:
    """Yield weighted trips from raw visit files, valid only inside the ``with`` block.

    Trip extraction scans its input up to three times, so the CSV is parsed once and
    materialized to temporary storage.
    """
    visits = read_visits_csv(spark, path).where(zones.contains("dest"))
    with spooled(
        visits.select("taxi_id", "day_no", "time_slot", "dest")
    ) as parsed_visits:
        yield extract_weighted_trips(parsed_visits, zones)


def write_origin_stage(
    trips: DataFrame, path: str, zones: Zones, fmt: str
) -> DataFrame:
    """Overwrite the origin stage from weighted trips, and return the stored rows."""
    origin = build_origin_table(route_counts(trips), zones)
    return write_stage(origin, path, fmt, {"zones": list(zones.codes)})


def write_noise_stage(
    trips: DataFrame,
    path: str,
    zones: Zones,
    mechanism: Mechanism,
    fmt: str,
    secret: str | None = None,
) -> DataFrame:
    """Overwrite the noise stage from weighted trips, and return the stored rows."""
    noisy_trips = perturb_trips(
        explode_copies(trips, "trips"), zones, mechanism, secret or new_secret()
    )
    settings = {"zones": list(zones.codes), **mechanism.rates}
    return write_stage(
        noisy_trips.select(*TRIP_COLUMNS, *NOISY_PAIR_COLUMNS), path, fmt, settings
    )
