"""Tests that packing preserves tokens, lower bounds hold and exchanges reduce sequence counts."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from hushroute.llm import queries
from hushroute.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from hushroute.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents_df,
)
from tests.support import assert_same_rows, collect_rows


@st.composite
def instances(draw):
    capacity = draw(st.integers(1, 30))
    return (
        np.array(draw(st.lists(st.integers(1, capacity), max_size=8)), np.int64),
        capacity,
    )


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted([*loads[:i], load + first, *loads[i + 1 :]]))
        for i, load in enumerate([*loads, 0])
    }
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def count_gapless_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def split_into_chunks(ids, capacity):
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    return [
        (n, max(end - capacity, 0), ids[max(end - capacity, 0) : end])
        for n, end in enumerate(ends)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(instances())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(instance):
    lengths, capacity = instance
    best_fit_bins = count_gapless_sequences(
        zip(*best_fit_decreasing(lengths, capacity), lengths), capacity
    )
    optimal_bins = brute_force_min_bins(lengths.tolist(), capacity)
    assert (
        math.ceil(lengths.sum() / capacity)
        <= bin_count_lower_bound(lengths, capacity)
        <= optimal_bins
        <= best_fit_bins
    )


def test_best_fit_picks_bin_with_least_remaining_capacity():
    assert best_fit_decreasing(np.array([12, 10, 9, 1]), 20)[0].tolist() == [0, 1, 1, 1]


def test_dual_feasible_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.full(100, 34), 100) == 50
    assert bin_count_lower_bound(np.array([75] * 30 + [26] * 30), 100) == 40


def test_exchanges_reduce_sequence_count_and_preserve_optimal_partitions(spark):
    rng = random.Random(0)
    rows = [(n % 900, None, rng.randint(15, 60)) for n in range(1200)]
    pieces_df = make_documents_df(spark, rows, "length int")
    baseline_rows, exchanged_rows = (
        collect_and_check_passthrough(pack_pieces(pieces_df, 100, 40, exchanges))
        for exchanges in (0, 3)
    )

    def get_placements(packed_rows):
        return [
            (row["sequence_id"], row["offset"], row["length"]) for row in packed_rows
        ]

    assert_same_rows(
        [(row["doc_id"], row["text"], row["length"]) for row in exchanged_rows], rows
    )
    num_sequences = count_gapless_sequences(get_placements(exchanged_rows), 100)
    assert num_sequences < count_gapless_sequences(get_placements(baseline_rows), 100)
    optimal_rows = [
        row for row in baseline_rows if row["partition_bins"] == row["partition_bound"]
    ]
    assert optimal_rows and all(row in exchanged_rows for row in optimal_rows)
    partition_stats = {
        (r["partition"], r["partition_bins"], r["partition_bound"])
        for r in exchanged_rows
    }
    assert sum(bins for _, bins, _ in partition_stats) == num_sequences
    assert all(bins >= bound for _, bins, bound in partition_stats)


def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary, encode):
    rows = [*EDGE_CASE_ROWS, (1, " the" * 63), (2, " the" * 64), (3, " the" * 127)]
    packed_df = pack_pieces(
        tokenize_and_split(make_documents_df(spark, rows), vocabulary, 64, end_id=2), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = []
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4")[row.offset : row.offset + row.length]
        actual.append((row.doc_id, row.piece, row.start, ids.tolist()))
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
        assert len(sequence.ids) <= 4 * 64
    expected = [
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in split_into_chunks([*encode(text), 2], 64)
    ]
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_rows_and_invalid_length_raises(spark, vocabulary):
    assert pack_pieces(
        tokenize_and_split(make_documents_df(spark, []), vocabulary, 64, end_id=2), 64
    ).isEmpty()
    with pytest.raises(PythonException, match="between 1 and 64"):
        pack_pieces(make_documents_df(spark, [(1, "", None)], "length int"), 64)


def test_packed_sequences_query_has_under_one_percent_padding(
    spark, corpus, texts, encode
):
    rows = collect_rows(queries.packed_sequences(spark, corpus.path))
    expected = [
        (doc_id, piece, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, text in texts.items()
        for piece, start, ids in split_into_chunks([*encode(text), 2], 1024)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    num_sequences = count_gapless_sequences([(*row[5:7], row[3]) for row in rows], 1024)
    assert num_sequences * 1024 < 1.01 * sum(row[3] for row in rows)
