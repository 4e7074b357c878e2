"""Validate noisy reports, attach their noise settings and aggregate them into histograms.

Operators that need the noise settings read them from the columns ``p`` and ``q``. These come
from ``with_mechanism`` for a single study, or from ``join_campaign_settings`` for device reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    count,
    count_if,
    exp,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    length,
    lit,
    max_by,
    octet_length,
    struct,
    when,
    xxhash64,
)

from hushroute.bounded import broadcast_if_small
from hushroute.functions.bits import is_binary, is_bit_string
from hushroute.settings import Mechanism

NOISY_PAIR_COLUMNS = ("noise_start", "noise_end")
SIDES = ("start", "end")
RATE_COLUMNS = ("p", "q")

# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
_SKETCH_PRECISION = 14

# A positive bigint holds 63 bits: a leading 1 and two bit strings of this width.
_MAX_NUMERIC_WIDTH = 31


def is_valid_report(width: int | Column) -> Column:
    """Check that both reported strings consist of exactly ``width`` binary digits."""
    return is_bit_string("noise_start", width) & is_bit_string("noise_end", width)


def filter_valid_reports(reports: DataFrame, width: int) -> DataFrame:
    """Drop reports with a null or malformed bit string. Strings are not trimmed or padded."""
    return reports.where(is_valid_report(width))


def with_mechanism(df: DataFrame, mechanism: Mechanism) -> DataFrame:
    """Add the mechanism's ``p`` and ``q`` as constant columns."""
    return df.withColumns({"p": lit(mechanism.p), "q": lit(mechanism.q)})


def select_campaign_settings(campaigns: DataFrame) -> DataFrame:
    """Return each campaign's ``dest_size``, ``epsilon``, ``p`` and ``q``."""
    return campaigns.select(
        "campaign_id",
        "dest_size",
        "epsilon",
        col("p_value").alias("p"),
        exp(-col("epsilon")).alias("q"),
    )


def join_campaign_settings(
    df: DataFrame, campaigns: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join campaign settings on ``campaign_id``; by default, drop rows of unknown campaigns."""
    return df.join(
        broadcast_if_small(select_campaign_settings(campaigns)), "campaign_id", how
    )


def filter_valid_deliveries(deliveries: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return device reports valid for a known campaign, with its settings. Duplicates are kept."""
    return join_campaign_settings(deliveries, campaigns).where(
        is_valid_report(col("dest_size"))
    )


def deduplicate_reports(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate deliveries, keeping ``report_id``, ``campaign_id`` and ``columns``.

    Redeliveries are exact duplicates, so ``distinct`` on the required columns is sufficient. It
    runs as a hash aggregate that deduplicates each partition before the shuffle.
    """
    return deliveries.select("report_id", "campaign_id", *columns).distinct()


def get_accepted_reports(
    deliveries: DataFrame, campaigns: DataFrame, *columns: str
) -> DataFrame:
    """Return valid, deduplicated reports with their bit strings, settings and ``columns``."""
    return filter_valid_deliveries(
        deduplicate_reports(deliveries, *NOISY_PAIR_COLUMNS, *columns), campaigns
    )


def report_status() -> Column:
    """Return the rejection reason, or ``accepted``, for a report left-joined to its campaign."""
    start = col("noise_start")
    end = col("noise_end")
    width = col("dest_size")
    return (
        when(width.isNull(), "unknown_campaign")
        .when(start.isNull() | end.isNull(), "missing_bits")
        .when((length(start) != width) | (length(end) != width), "wrong_width")
        .when(~is_binary("noise_start") | ~is_binary("noise_end"), "bad_character")
        .otherwise("accepted")
    )


def build_report_histogram(reports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``reports`` per noisy pair and ``by`` group. Recovery only needs these counts."""
    return reports.groupBy(*by, *NOISY_PAIR_COLUMNS).agg(count("*").alias("reports"))


def get_distinct_noisy_pairs(reports: DataFrame) -> DataFrame:
    """Return the distinct noisy pairs in ``reports``."""
    return reports.select(*NOISY_PAIR_COLUMNS).distinct()


def explode_endpoints(reports: DataFrame, *columns: str) -> DataFrame:
    """Explode each report into a start row and an end row, with ``side`` and ``bits`` columns."""
    endpoints = [
        struct(lit(side).alias("side"), col(f"noise_{side}").alias("bits"))
        for side in SIDES
    ]
    return reports.select(*columns, inline(array(*endpoints)))


@dataclass(frozen=True)
class ReportProfile:
    """The bit string width of a report table, with its valid and rejected row counts."""

    width: int
    usable: int
    rejected: int


def profile_reports(reports: DataFrame, width: int | None = None) -> ReportProfile:
    """Count valid and rejected rows in one pass.

    ``width`` defaults to the most common positive string length, preferring the shorter on a tie.
    """
    if width is not None:
        valid_count, row_count = reports.agg(
            count_if(is_valid_report(width)), count("*")
        ).first()
        return ReportProfile(width, valid_count, row_count - valid_count)
    lengths = reports.select(
        is_valid_report(octet_length("noise_start")).alias("usable"),
        explode(array(*[length(column) for column in NOISY_PAIR_COLUMNS])).alias(
            "width"
        ),
    )
    per_width = lengths.groupBy("width").agg(
        count("*").alias("strings"), count_if("usable").alias("usable")
    )
    frequency_key = when(col("width") > 0, struct("strings", -col("width")))
    width, valid_strings, total_strings = per_width.agg(
        max_by("width", frequency_key),
        max_by("usable", frequency_key),
        F.sum("strings"),
    ).first()
    valid_count = (valid_strings or 0) // len(NOISY_PAIR_COLUMNS)
    row_count = (total_strings or 0) // len(NOISY_PAIR_COLUMNS)
    return ReportProfile(width or 1, valid_count, row_count - valid_count)


def summarize_reports(deliveries: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Summarize report counts, widths and validity per campaign, including empty campaigns."""
    is_valid = col("usable")
    lengths = [length(column) for column in NOISY_PAIR_COLUMNS]
    common_aggs = [
        F.sum("deliveries").alias("deliveries"),
        F.min("min_width").alias("min_width"),
        F.max("max_width").alias("max_width"),
    ]
    # Aggregate in three stages; two count_distinct calls in one aggregation would triple the rows.
    per_campaign = (
        join_campaign_settings(deliveries, campaigns)
        .withColumn("usable", is_valid_report(col("dest_size")))
        .select(
            "campaign_id",
            "report_id",
            when(is_valid, _pair_key(campaigns)).alias("pair"),
            lit(1).alias("deliveries"),
            least(*lengths).alias("min_width"),
            greatest(*lengths).alias("max_width"),
        )
        .groupBy("campaign_id", "pair", "report_id")
        .agg(*common_aggs)
        .groupBy("campaign_id", "pair")
        .agg(*common_aggs, count("*").alias("reports"))
        .groupBy("campaign_id")
        .agg(
            *common_aggs,
            F.sum("reports").alias("reports"),
            F.sum(when(col("pair").isNotNull(), col("reports"))).alias("valid_reports"),
            count("pair").alias("distinct_pairs"),
        )
    )
    count_columns = ["deliveries", "reports", "valid_reports", "distinct_pairs"]
    return (
        campaigns.join(per_campaign, "campaign_id", "left")
        .fillna(0, count_columns)
        .select(
            "campaign_id",
            *count_columns[:2],
            "min_width",
            "max_width",
            *count_columns[2:],
        )
    )


def estimate_likelihood_table_sizes(
    deliveries: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Estimate each campaign's number of distinct noisy pairs and likelihood table rows.

    Only one sketch per task and campaign is shuffled.
    """
    sketch = hll_sketch_agg(xxhash64(*NOISY_PAIR_COLUMNS), _SKETCH_PRECISION)
    return (
        filter_valid_deliveries(deliveries, campaigns)
        .groupBy("campaign_id", "dest_size")
        .agg(hll_sketch_estimate(sketch).alias("distinct_pairs"))
        .withColumn(
            "likelihood_rows",
            col("distinct_pairs") * col("dest_size") * col("dest_size"),
        )
    )


def _pair_key(campaigns: DataFrame) -> Column:
    """Return a grouping key that uniquely identifies the noisy pair of a valid report.

    A bigint is far cheaper to shuffle than a string; prefixing a 1 preserves leading zeros.
    The key falls back to a string if any campaign is too wide to fit in a bigint.
    """
    if campaigns.where(col("dest_size") > _MAX_NUMERIC_WIDTH).isEmpty():
        return conv(concat(lit("1"), *NOISY_PAIR_COLUMNS), 2, 10).cast("bigint")
    return concat(*NOISY_PAIR_COLUMNS)
