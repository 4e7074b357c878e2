"""Read input tables stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushroute.sources import schemas
from hushroute.zones import Zones

_SCHEMAS = {
    "taxi_visits": schemas.DELIVERED_VISITS,
    "visit_lines": schemas.VISIT_LINES,
    "noisy_trips": schemas.NOISE_STAGE,
    "noisy_trips_wide": schemas.NOISE_STAGE,
    "device_reports": schemas.DEVICE_REPORTS,
    "zone_codes": schemas.ZONE_CODES,
    "campaigns": schemas.CAMPAIGNS,
    "route_priors": schemas.ROUTE_PRIORS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its schema if known to avoid a Spark job that reads Parquet footers."""
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_zones(spark: SparkSession, data_dir: str) -> Zones:
    """Read the configured zone list from a data folder."""
    return Zones.from_table(read_table(spark, data_dir, "zone_codes"))
