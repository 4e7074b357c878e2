"""Downsample study inputs by taxi, so that each sampled taxi's trips stay intact."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from hushroute.operators.sampling import is_sampled_taxi
from hushroute.sources.stages import write_stage


def store_taxi_samples(
    visits: DataFrame, output_dir: str, rates: Mapping[str, float], seed: int = 0
) -> DataFrame:
    """Write all visits of each named sample's taxis to ``<output_dir>/<name>``.

    Returns one row per taxi with its ``visits`` count and an ``in_<name>`` flag per sample. The
    samples are nested, so each is filtered from the next larger one rather than the full table.
    """
    sample_filters = {name: is_sampled_taxi(rate, seed) for name, rate in rates.items()}
    source = visits
    for name in sorted(rates, key=rates.get, reverse=True):
        settings = {"rate": rates[name], "seed": seed}
        source = write_stage(
            source.where(sample_filters[name]),
            f"{output_dir}/{name}",
            settings=settings,
        )
    return (
        visits.where(col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg(count("*").alias("visits"))
        .withColumns(
            {f"in_{name}": is_sampled for name, is_sampled in sample_filters.items()}
        )
    )
