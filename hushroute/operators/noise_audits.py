"""Check that noise was applied to reports as configured. Both recovery and privacy depend on it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from hushroute.functions.bits import count_ones, count_ones_by_position
from hushroute.functions.response import ENDPOINTS_PER_REPORT
from hushroute.operators.blocks import to_bit_matrix
from hushroute.operators.reports import NOISY_PAIR_COLUMNS, SIDES
from hushroute.operators.trips import has_listed_endpoints
from hushroute.settings import Mechanism
from hushroute.zones import Zones


def compute_bit_rates(
    reports: DataFrame, zones: Zones, mechanism: Mechanism
) -> DataFrame:
    """Compute the rate of set bits in valid, labelled reports by side, position and whether the
    position is the true zone. ``z_score`` compares the observed rate with the configured rate.
    """
    endpoints = [
        struct(
            lit(side).alias("side"),
            zones.position(f"{side}_zone").alias("true_pos"),
            col(f"noise_{side}").alias("bits"),
        )
        for side in SIDES
    ]
    per_true_zone = (
        reports.where(has_listed_endpoints(zones))
        .select(inline(array(*endpoints)))
        .groupBy("side", "true_pos")
        .agg(
            F.count("*").alias("bit_total"),
            count_ones_by_position("bits", len(zones)).alias("ones"),
        )
        .select(
            "side", "true_pos", "bit_total", posexplode("ones").alias("index", "ones")
        )
        .withColumn("zone_pos", col("index") + 1)
    )
    total, ones = col("bit_total"), col("ones")
    rate = when(col("true_bit"), mechanism.p).otherwise(mechanism.q)
    return (
        per_true_zone.groupBy(
            "side", "zone_pos", (col("zone_pos") == col("true_pos")).alias("true_bit")
        )
        .agg(F.sum(total).alias("bit_total"), F.sum(ones).alias("ones"))
        .withColumn("rate", ones / total)
        .withColumn("z_score", (ones - total * rate) / sqrt(total * rate * (1 - rate)))
    )


def compute_bit_correlations(
    reports: DataFrame, zones: Zones, mechanism: Mechanism
) -> DataFrame:
    """Compute pairwise bit correlations in valid, labelled reports, conditional on the true zones.

    Bit positions are 1-based indices into the concatenated start and end strings.
    """
    width = len(zones)
    true_bit_columns = [f"{side}_bit" for side in SIDES]
    labelled_bits = reports.where(has_listed_endpoints(zones)).select(
        concat(*NOISY_PAIR_COLUMNS).alias("bits"),
        (zones.position("start_zone") - 1).alias(true_bit_columns[0]),
        (zones.position("end_zone") - 1 + width).alias(true_bit_columns[1]),
    )

    def sum_residual_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, count = np.zeros((2 * width, 2 * width)), 0
        for batch in batches:
            residuals = _compute_standardized_residuals(
                batch, true_bit_columns, mechanism.p, mechanism.q
            )
            sums += residuals.T @ residuals
            count += batch.num_rows
        if count:
            a, b = np.triu_indices(2 * width, 1)
            yield pa.record_batch(
                {
                    "bit_a": pa.array(a + 1, pa.int32()),
                    "bit_b": pa.array(b + 1, pa.int32()),
                    "product": sums[a, b],
                    "reports": np.full(len(a), count),
                }
            )

    return (
        labelled_bits.mapInArrow(
            sum_residual_products,
            "bit_a int, bit_b int, product double, reports bigint",
        )
        .groupBy("bit_a", "bit_b")
        .agg(
            (F.sum("product") / F.sum("reports")).alias("correlation"),
            (F.sum("product") / sqrt(F.sum("reports"))).alias("z_score"),
        )
    )


def compute_device_bit_scores(
    reports: DataFrame, max_z_score: float = 5.0
) -> DataFrame:
    """Compute the z-score of each taxi's set-bit count given its campaigns, and flag outliers.

    Too few set bits indicate missing noise and a privacy leak; too many bias the estimate.
    """
    p = col("p")
    q = col("q")
    num_other_zones = col("dest_size") - 1
    mean = ENDPOINTS_PER_REPORT * (p + num_other_zones * q)
    variance = ENDPOINTS_PER_REPORT * (p * (1 - p) + num_other_zones * q * (1 - q))
    return (
        reports.where(col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg(
            F.count("*").alias("reports"),
            F.sum(count_ones("noise_start") + count_ones("noise_end")).alias("ones"),
            F.sum(mean).alias("expected_ones"),
            F.sum(variance).alias("variance"),
        )
        .withColumn("z_score", (col("ones") - col("expected_ones")) / sqrt("variance"))
        .withColumn("flagged", F.abs("z_score") > max_z_score)
        .drop("variance")
    )


def _compute_standardized_residuals(
    batch: pa.RecordBatch, true_bit_columns: Sequence[str], p: float, q: float
) -> np.ndarray:
    """Return each bit's deviation from its mean in standard deviations, with one row per report."""
    bits = to_bit_matrix(batch["bits"])
    means = np.full(bits.shape, q)
    for column in true_bit_columns:
        means[np.arange(len(bits)), batch[column].to_numpy()] = p
    return (bits - means) / np.sqrt(means * (1 - means))
