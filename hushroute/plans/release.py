"""Publish anonymized trips that contain only their noisy endpoint pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hushroute.functions.draws import draw, new_secret, secret_seed
from hushroute.operators.perturb import warn_if_understated, with_noisy_endpoints
from hushroute.operators.reports import NOISY_PAIR_COLUMNS, with_mechanism
from hushroute.operators.trips import TRIP_KEY, extract_trips
from hushroute.settings import Mechanism
from hushroute.sources.stages import check_format, write_stage
from hushroute.zones import Zones


def release_anonymous_reports(
    visits: DataFrame,
    path: str,
    zones: Zones,
    mechanism: Mechanism,
    fmt: str = "parquet",
) -> DataFrame:
    """Overwrite a table with one noisy pair per trip, and return the stored rows.

    Trips are repartitioned and sorted by a random key derived from a secret, so neither file
    placement nor row order leaks the taxi or time. The width and bit probabilities are saved as
    stage metadata; the secret is not.
    """
    check_format(fmt)
    warn_if_understated(mechanism)
    seed = secret_seed(visits.sparkSession, new_secret(), *TRIP_KEY)
    trips = with_mechanism(
        extract_trips(visits, zones).withColumn("seed", seed), mechanism
    )
    shuffled_reports = (
        with_noisy_endpoints(trips, zones)
        .select(*NOISY_PAIR_COLUMNS, draw("seed", "order").alias("ticket"))
        .repartition("ticket")
        .sortWithinPartitions("ticket")
    )
    return write_stage(
        shuffled_reports.select(*NOISY_PAIR_COLUMNS),
        path,
        fmt,
        {"width": len(zones), **mechanism.rates},
    )
