"""Fleet segmentation using k-means on each taxi's share of visits per zone.

MLlib's ``KMeans`` does not accept initial centroids and may leave clusters empty. Initialising
from taxis grouped by their most visited zone makes the result deterministic, and never worse
than that grouping, since no iteration increases the within-cluster sum of squares.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    transform,
)

from hushroute.models.profiles import as_matrix, count_zones_per_taxi
from hushroute.session import checkpoint_table
from hushroute.sources.stages import write_stage
from hushroute.zones import Zones

log = logging.getLogger(__name__)

# Squared distances below this are floating-point error from averaging identical profiles.
_SAME_PROFILE_TOLERANCE = 1e-20


def cluster_taxis(
    visits: DataFrame,
    means_path: str,
    zones: Zones,
    clusters: int = 8,
    tolerance: float = 0.01,
    max_iter: int = 100,
) -> DataFrame:
    """Assign each taxi a ``cluster_no`` and write each cluster's mean profile to ``means_path``.

    Converges once the fraction of taxis closer to another cluster's mean is at most ``tolerance``.
    """
    zones = zones.by_code()
    profiles = checkpoint_table(
        count_zones_per_taxi(visits, "dest", zones, lit(1)).select(
            "taxi_id",
            col("total").alias("visits"),
            transform("tally", lambda count: count / col("total")).alias("profile"),
        )
    )
    centroids = _init_centroids(profiles, zones, clusters)
    centroids = _refine_centroids(profiles, centroids, clusters, tolerance, max_iter)
    assignments = profiles.withColumn(
        "cluster_no", _nearest_centroid(centroids)["cluster_no"]
    )

    means = (
        assignments.groupBy("cluster_no")
        .agg(F.count("*").alias("taxis"), _mean_profile(len(zones)))
        .select("cluster_no", "taxis", posexplode("mean").alias("index", "share"))
        .withColumn("zone_code", zones.code_at(col("index") + 1))
    )
    write_stage(means.select("cluster_no", "taxis", "zone_code", "share"), means_path)
    return assignments.drop("profile")


def _init_centroids(profiles: DataFrame, zones: Zones, clusters: int) -> np.ndarray:
    """Initialise centroids from the mean profiles of taxis grouped by most visited zone.

    The largest groups each get a centroid, and all remaining taxis share the last one.
    """
    groups = (
        profiles.groupBy(
            array_position("profile", array_max("profile")).alias("favourite")
        )
        .agg(F.count("*").alias("taxis"), _mean_profile(len(zones)))
        .collect()
    )
    groups.sort(key=lambda group: (-group.taxis, group.favourite))
    centroids = [group.mean for group in groups[: clusters - 1]]
    remaining = groups[clusters - 1 :]
    if remaining:
        centroids.append(
            np.average(
                [g.mean for g in remaining],
                axis=0,
                weights=[g.taxis for g in remaining],
            )
        )
    return np.reshape(centroids, (-1, len(zones)))


def _refine_centroids(
    profiles: DataFrame,
    centroids: np.ndarray,
    clusters: int,
    tolerance: float,
    max_iter: int,
) -> np.ndarray:
    """Run Lloyd's algorithm, reseeding empty clusters from taxis far from their own centroid."""
    prev_centroids = None
    for _ in range(max_iter):
        cluster_no = col("own.cluster_no")
        is_reassigned = (
            lit(True)
            if prev_centroids is None
            else cluster_no != _nearest_centroid(prev_centroids)["cluster_no"]
        )
        cluster_stats = (
            profiles.withColumn("own", _nearest_centroid(centroids))
            .withColumn("moved", is_reassigned)
            .groupBy(cluster_no)
            .agg(
                F.count("*").alias("taxis"),
                count_if("moved").alias("moved"),
                _mean_profile(centroids.shape[1]),
                F.max(struct("own.distance", "profile")).alias("farthest"),
            )
            .collect()
        )
        if sum(row.moved for row in cluster_stats) <= tolerance * sum(
            row.taxis for row in cluster_stats
        ):
            return centroids if prev_centroids is None else prev_centroids
        outliers = sorted((row.farthest for row in cluster_stats), reverse=True)[
            : clusters - len(cluster_stats)
        ]
        seeds = [
            outlier.profile
            for outlier in outliers
            if outlier.distance > _SAME_PROFILE_TOLERANCE
        ]
        # Assignments are comparable across iterations only if no cluster was added or dropped.
        prev_centroids = (
            centroids if len(cluster_stats) == len(centroids) and not seeds else None
        )
        centroids = np.array([row.mean for row in sorted(cluster_stats)] + seeds)
    log.warning("the clusters have not settled after %d steps", max_iter)
    return centroids


def _mean_profile(width: int) -> Column:
    avg_exprs = ", ".join(f"avg(profile[{index}])" for index in range(width))
    return expr(f"array({avg_exprs})").alias("mean")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the ``cluster_no`` and squared ``distance`` of the centroid nearest to ``profile``."""

    @arrow_udf("cluster_no int, distance double")
    def assign_cluster(profile: pa.Array) -> pa.Array:
        points = as_matrix(profile, centroids.shape[1])
        distances = np.stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=0).astype(np.int32), distances.min(axis=0)],
            ["cluster_no", "distance"],
        )

    return assign_cluster("profile")
