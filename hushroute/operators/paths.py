"""Extract and count paths: sequences of a taxi's consecutive stops, each a stay in one zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, row_number, when

from hushroute.functions.clock import has_day_and_slot
from hushroute.operators.trips import prepare_visits, build_taxi_timelines
from hushroute.session import checkpoint_table
from hushroute.zones import Zones


def extract_path_traversals(visits: DataFrame, zones: Zones, length: int) -> DataFrame:
    """Return every sequence of ``length`` consecutive stops per taxi as ``stop_1``, ``stop_2``, ...

    Traversals overlap and have no time limit. Visits without a time or a listed zone are ignored.
    ``section`` is the section of the taxi's timeline that contains the first stop.
    """
    if length < 2:
        raise ValueError(f"a path has at least 2 stops, not {length}")
    stop_columns = _stop_columns(length)
    is_last_in_zone = ~col("next_zone").eqNullSafe(col("start_zone"))
    timelines = (
        build_taxi_timelines(prepare_visits(visits, zones).where(has_day_and_slot()))
        .without_repeats()
        .with_next("start_zone", "next_zone")
        .where(is_last_in_zone)
        .with_next("start_zone", *stop_columns[1:])
    )
    return timelines.rows.where(col(stop_columns[-1]).isNotNull()).select(
        "taxi_id",
        "section",
        col("start_zone").alias(stop_columns[0]),
        *stop_columns[1:],
    )


def get_top_paths(
    visits: DataFrame, zones: Zones, length: int = 3, k: int = 10
) -> DataFrame:
    """Return the ``k`` most traversed paths, with their rank and exact distinct taxi count."""
    stop_columns = _stop_columns(length)
    # Grouping by section needs no shuffle. Only a taxi split across sections can be counted twice
    # for a path, so all other taxi IDs are set to null before the counts are shuffled.
    split_taxi_id = when(col("section") > 0, col("taxi_id")).alias("cut_taxi")
    taxi_count = when(col("cut_taxi").isNull(), col("sections")).otherwise(1)
    counts = (
        extract_path_traversals(visits, zones, length)
        .groupBy("taxi_id", "section", *stop_columns)
        .count()
        .groupBy(split_taxi_id, *stop_columns)
        .agg(F.sum("count").alias("passages"), count("*").alias("sections"))
        .groupBy(*stop_columns)
        .agg(F.sum("passages").alias("passages"), F.sum(taxi_count).alias("taxis"))
    )
    sort_order = [desc("passages"), *stop_columns]
    rank = row_number().over(Window.orderBy(*sort_order))
    return counts.orderBy(*sort_order).limit(k).select(rank.alias("path_rank"), "*")


def find_frequent_paths(
    visits: DataFrame, zones: Zones, length: int = 5, min_share: float = 0.0005
) -> DataFrame:
    """Return paths with at least ``min_share`` of ``total`` traversals, as ``>``-separated codes.

    The counts are exact. Partial aggregation runs before the shuffle, and the number of
    distinct paths is bounded by the zone list, so a sketch would save little.
    """
    path = concat_ws(">", *_stop_columns(length)).alias("path")
    counts = checkpoint_table(
        extract_path_traversals(visits, zones, length)
        .groupBy(path)
        .agg(count("*").alias("passages"))
    )
    counts_with_total = counts.withColumn(
        "total", counts.select(F.sum("passages")).scalar()
    )
    return counts_with_total.where(col("passages") / col("total") >= min_share)


def _stop_columns(length: int) -> list[str]:
    return [f"stop_{number}" for number in range(1, length + 1)]
