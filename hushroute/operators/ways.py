"""Infer each taxi's zone trajectory from its linked reports with the forward-backward algorithm.

A report propagates the belief at one stop to the next through the matrix ``diag(a) T diag(b)``,
where ``T`` is the transition matrix and ``a`` and ``b`` are the odds of its two bit strings. A very
long trajectory is split into sections. Each is first reduced to the product of its matrices; those
few products give the beliefs at the boundaries, and then every section is decoded independently.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    concat,
    concat_ws,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
)

from hushroute.operators.blocks import to_bit_matrix
from hushroute.operators.reports import NOISY_PAIR_COLUMNS
from hushroute.operators.routes import RANKING_DECIMALS
from hushroute.operators.timelines import Timelines, measure_skew
from hushroute.session import checkpoint_table, task_count
from hushroute.zones import Zones

_TRAJECTORY_KEY = ["campaign_id", "taxi_id"]
_ORDER_COLUMNS = ["sent_micros", "report_id"]
_STOPS_SCHEMA = "campaign_id bigint, taxi_id string, stop_no bigint, zone_code string, posterior double"
_BOUNDARY_SCHEMA = (
    "way string, section int, passed bigint, ahead array<double>, behind array<double>"
)
_REPORTS_PER_BATCH = 32_768


@dataclass(frozen=True, eq=False)
class MovementModel:
    """A campaign's fitted origin-destination ``weights``, and the ``odds_ratio`` of a set bit."""

    weights: np.ndarray
    odds_ratio: float

    @property
    def shares(self) -> np.ndarray:
        return self.weights.sum(axis=1)

    @property
    def moves(self) -> np.ndarray:
        return _normalize_rows(self.weights)

    def odds(self, pairs: pa.Array) -> list[np.ndarray]:
        """Return the odds of the start and end bit strings, per report and zone."""
        return np.hsplit(np.where(to_bit_matrix(pairs), self.odds_ratio, 1.0), 2)


def reconstruct_trajectories(
    reports: DataFrame,
    models: Mapping[int, MovementModel],
    zones: Zones,
    section_rows: int = 16_384,
) -> DataFrame:
    """Return each stop's most likely ``zone_code`` and ``posterior``; ties go to the lowest code.

    A trajectory is a taxi's usable reports in one campaign, ordered by ``sent_at`` and
    ``report_id``. Its ``n`` reports describe stops 1 to ``n + 1``. Reports with a null taxi or
    timestamp are dropped.
    """
    linked_reports = reports.dropna(subset=["taxi_id", "sent_at"]).select(
        concat_ws(" ", *_TRAJECTORY_KEY).alias("way"),
        *_TRAJECTORY_KEY,
        unix_micros("sent_at").alias("sent_micros"),
        "report_id",
        concat(*NOISY_PAIR_COLUMNS).alias("pair"),
    )
    skew = measure_skew(
        linked_reports,
        "way",
        _ORDER_COLUMNS,
        busy_rows=section_rows,
        section_rows=section_rows,
    )
    sections = (
        Timelines.of(linked_reports, "way", _ORDER_COLUMNS, skew)
        .rows.repartition(task_count(reports.sparkSession), "way", "section")
        .groupBy("way", "section", *_TRAJECTORY_KEY)
        .agg(
            sort_array(collect_list(struct(*_ORDER_COLUMNS, "pair")))["pair"].alias(
                "pairs"
            )
        )
    )
    null_belief = lit(None).cast("array<double>")
    boundary_defaults = {
        "passed": lit(0).cast("long"),
        "ahead": null_belief,
        "behind": null_belief,
    }
    if skew.cuts is None:
        sections = sections.withColumns(boundary_defaults)
    else:
        sections = checkpoint_table(sections)
        unsplit = sections.where("section = 0")
        split = sections.where("section > 0")
        with_beliefs = split.join(
            _compute_boundary_beliefs(split, models), ["way", "section"]
        )
        sections = unsplit.withColumns(boundary_defaults).unionByName(with_beliefs)

    codes = zones.codes

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            campaign_ids = batch["campaign_id"].to_numpy()
            chunk_ids = np.cumsum(batch["pairs"].value_lengths()) // _REPORTS_PER_BATCH
            for campaign_id, chunk_id in set(
                zip(campaign_ids.tolist(), chunk_ids.tolist())
            ):
                chunk = batch.filter(
                    (campaign_ids == campaign_id) & (chunk_ids == chunk_id)
                )
                yield _decode_sections(chunk, models[campaign_id], codes)

    return sections.mapInArrow(decode_batches, _STOPS_SCHEMA)


def _compute_boundary_beliefs(
    sections: DataFrame, models: Mapping[int, MovementModel]
) -> DataFrame:
    """Compute each section's report offset (``passed``) and the forward (``ahead``) and backward
    (``behind``) beliefs at its boundaries."""

    @arrow_udf("array<double>")
    def multiply_matrices(campaign_ids: pa.Array, section_pairs: pa.Array) -> pa.Array:
        products = []
        for campaign_id, pairs in zip(campaign_ids.to_pylist(), section_pairs):
            transitions = models[campaign_id].moves
            matrix = np.eye(len(transitions))
            for start_odds, end_odds in zip(*models[campaign_id].odds(pairs.values)):
                matrix = (matrix * (start_odds / matrix.sum())) @ transitions * end_odds
            products.append(matrix.ravel())
        return pa.array(products)

    def propagate_beliefs(trajectory: pa.Table) -> pa.Table:
        trajectory = trajectory.sort_by("section")
        prior = models[trajectory["campaign_id"][0].as_py()].shares
        matrices = trajectory["product"].combine_chunks().flatten().to_numpy()
        matrices = matrices.reshape(-1, len(prior), len(prior))
        forward = accumulate(
            matrices[:-1], lambda acc, m: _normalize_rows(acc @ m), initial=prior
        )
        uniform = np.ones(len(prior))
        _, *backward = accumulate(
            matrices[:0:-1], lambda acc, m: _normalize_rows(m @ acc), initial=uniform
        )
        sizes = trajectory["size"].to_numpy().astype(np.int64)
        return pa.table(
            {
                "way": trajectory["way"],
                "section": trajectory["section"],
                "passed": np.cumsum(sizes) - sizes,
                "ahead": list(forward),
                "behind": pa.array([*reversed(backward), None], pa.list_(pa.float64())),
            }
        )

    summary_columns = {
        "size": size("pairs"),
        "product": multiply_matrices("campaign_id", "pairs"),
    }
    return (
        sections.withColumns(summary_columns)
        .drop("pairs")
        .groupBy("way")
        .applyInArrow(propagate_beliefs, _BOUNDARY_SCHEMA)
    )


def _decode_sections(
    sections: pa.RecordBatch, model: MovementModel, codes: tuple[str, ...]
) -> pa.RecordBatch:
    """Run vectorized forward-backward on sections, longest first so active ones form a prefix."""
    sections = sections.take(np.argsort(sections["pairs"].value_lengths())[::-1])
    sizes = sections["pairs"].value_lengths().to_numpy().astype(np.int64)
    start_odds, end_odds = model.odds(sections["pairs"].flatten())
    transitions = model.moves
    num_zones = len(model.weights)
    first_report = np.cumsum(sizes) - sizes
    first_stop = first_report + np.arange(len(sizes))
    last_stop = first_stop + sizes

    forward, backward = np.ones((2, last_stop[-1] + 1, num_zones))
    forward[first_stop] = model.shares
    for beliefs, stop, name in (
        (forward, first_stop, "ahead"),
        (backward, last_stop, "behind"),
    ):
        boundary = sections[name]
        beliefs[stop[np.asarray(boundary.is_valid())]] = (
            boundary.flatten().to_numpy().reshape(-1, num_zones)
        )
    for step, num_active in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]))):
        stop = first_stop[:num_active] + step
        report = first_report[:num_active] + step
        forward[stop + 1] = _normalize_rows(
            (forward[stop] * start_odds[report]) @ transitions * end_odds[report]
        )
        stop = last_stop[:num_active] - step
        report = report + sizes[:num_active] - 2 * step - 1
        backward[stop - 1] = _normalize_rows(
            (backward[stop] * end_odds[report]) @ transitions.T * start_odds[report]
        )

    code_order = np.argsort(codes[:num_zones])
    posteriors = _normalize_rows(forward * backward)[:, code_order]
    best_zones = posteriors.round(RANKING_DECIMALS).argmax(axis=1)
    stop = np.arange(len(best_zones))
    section = np.repeat(np.arange(len(sizes)), sizes + 1)
    stops = pa.record_batch(
        {
            **{name: sections[name].take(section) for name in _TRAJECTORY_KEY},
            "stop_no": (sections["passed"].to_numpy() - first_stop)[section] + stop + 1,
            "zone_code": pa.array(codes).take(code_order[best_zones]),
            "posterior": posteriors[stop, best_zones],
        }
    )
    # A stop on a boundary belongs to the following section.
    is_last_section = np.asarray(sections["behind"].is_null())
    return stops.filter((stop < last_stop[section]) | is_last_section[section])


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    totals = rows.sum(axis=-1, keepdims=True)
    return rows / (totals + (totals == 0))
