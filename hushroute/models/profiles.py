"""Per-taxi zone count vectors, the feature shared by the models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, expr, lit

from hushroute.zones import Zones


def count_zones_per_taxi(
    df: DataFrame, zone_col: str, zones: Zones, weight: Column
) -> DataFrame:
    """Sum ``weight`` per taxi, by zone (``tally``, in ``zones`` order) and overall (``total``)."""
    sum_exprs = ", ".join(
        f"sum(IF(place = {position}, weight, 0))"
        for position in range(1, len(zones) + 1)
    )
    return (
        df.where(col("taxi_id").isNotNull() & zones.contains(zone_col))
        .select(
            "taxi_id", zones.position(zone_col).alias("place"), weight.alias("weight")
        )
        .groupBy("taxi_id")
        .agg(expr(f"array({sum_exprs})").alias("tally"), F.sum("weight").alias("total"))
    )


def zone_counts_or_zeros(zones: Zones) -> Column:
    """Return ``tally``, defaulting to zeros for taxis with no match in the left join."""
    return coalesce("tally", array_repeat(lit(0).cast("long"), len(zones))).alias(
        "tally"
    )


def as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), width)
