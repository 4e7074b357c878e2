"""Tests for compact-window MinHashes and passage deduplication against brute-force references."""

import random
from collections import defaultdict
from contextlib import contextmanager
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hushroute.llm import passages, queries, similar_runs
from hushroute.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64, lengths_to_offsets
from hushroute.llm.compact_windows import build_compact_windows
from hushroute.llm.passages import PassageSearchConfig, remove_duplicate_passages
from hushroute.llm.similar_runs import mark_similar_shingles
from hushroute.sources.files import spooled
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    apply_random_edits,
    generate_text,
    make_shingles,
    to_span_tuples,
    make_documents_df,
    split_words,
)
from tests.support import assert_same_rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 12), max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_compact_windows_cover_each_subsequence_minhash_once(texts, length):
    hashes = mix64(np.array([token for text in texts for token in text], np.uint64))
    tokens = RaggedArray(hashes, lengths_to_offsets([len(text) for text in texts]))
    multipliers = mix64(GOLDEN_RATIO_64 + np.arange(3, dtype=np.uint64)) | np.uint64(1)
    expected = []
    for text_index, offset in enumerate(tokens.offsets[:-1]):
        for start in range(len(texts[text_index]) - length + 1):
            window_hashes = hashes[offset + start : offset + start + length]
            min_hashes = window_hashes[
                (window_hashes * multipliers[:, None]).argmin(axis=1)
            ]
            expected += [
                (text_index, start, s)
                for s in mix64(min_hashes + np.arange(3, dtype=np.uint64))
            ]
    actual = [
        (text_index, position, signature)
        for text_index, signature, _, start, end in zip(
            *build_compact_windows(tokens, length, 3)
        )
        for position in range(start, end)
    ]
    assert sorted(actual) == sorted(expected)


def find_near_duplicate_words(texts, length=46):
    """Yield each text's word positions in subsequences similar to one in an earlier text."""
    runs_by_shingle = defaultdict(list)
    for text in texts:
        shingles = make_shingles(text)
        runs = [
            frozenset(shingles[i : i + length])
            for i in range(len(shingles) - length + 1)
        ]
        match_starts = [
            start
            for start, run in enumerate(runs)
            if any(
                100 * len(run & candidate) >= 80 * len(run | candidate)
                for candidate in {
                    candidate
                    for shingle in run
                    for candidate in runs_by_shingle[shingle]
                }
            )
        ]
        yield {
            position
            for start in match_starts
            for position in range(start, start + length + 4)
        }
        for run in runs:
            for shingle in run:
                runs_by_shingle[shingle].append(run)


def test_removes_exact_duplicate_passages_and_preserves_other_text(spark):
    passage = generate_text("passage", 50)
    too_short = generate_text("short", 49)
    rows = [(0, f"{passage} and {too_short}")]
    expected = [(0, f"{passage} and {too_short}")]
    for n in range(1, 40):
        prefix = f"{generate_text(n, 3 * n)} b{n}"
        suffix = f"a{n} {generate_text(-n, 60)} c{n} {too_short}"
        rows.append((n, f"{prefix} {passage.replace('k', 'K')}\n{suffix}"))
        expected.append((n, f"{prefix} {suffix}"))
    rows += [(50, f"twice {passage} over {passage}"), *EDGE_CASE_ROWS]
    expected.append((50, "twice over"))
    # Among the edge-case rows, only the copy with a null ID duplicates an earlier document.
    expected += [
        (None, "") if row == (None, generate_text("one id", 70)) else row
        for row in EDGE_CASE_ROWS
    ]

    result = collect_and_check_passthrough(
        remove_duplicate_passages(
            make_documents_df(spark, rows), PassageSearchConfig(group_size=8)
        )
    )
    assert_same_rows([(row["doc_id"], row["text"]) for row in result], expected)
    rows_by_id = {row["doc_id"]: row for row in result}
    assert to_span_tuples(rows_by_id[0]["shared_passages"]) == [(0, 50)]
    assert (
        rows_by_id[0]["removed_passages"] == rows_by_id[9008]["shared_passages"] == []
    )
    assert to_span_tuples(rows_by_id[2]["removed_passages"]) == [(7, 57)]


def test_near_duplicate_detection_approximates_brute_force(spark):
    rng = random.Random(0)
    copies = [
        apply_random_edits(generate_text(f"source {n % 12}", 160), n, rng.randint(0, 4))
        for n in range(48)
    ]
    texts = [
        f"{generate_text(n, 20)} {copy} {generate_text(-n - 1, 20)}"
        for n, copy in enumerate(copies)
    ]
    result_df = remove_duplicate_passages(
        make_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    actual = [
        {position for span in row.removed_passages for position in range(*span)}
        for row in result_df.collect()
    ]
    expected = list(find_near_duplicate_words(texts))
    assert all(removed <= allowed for removed, allowed in zip(actual, expected))
    # Most misses are non-matching words at the ends of a similar subsequence.
    assert sum(map(len, actual)) > 0.9 * sum(map(len, expected)) > 3000


def get_passage_spans(spark, texts, config=PassageSearchConfig()):
    result_df = remove_duplicate_passages(
        make_documents_df(spark, enumerate(texts)), config
    ).orderBy("doc_id")
    rows = collect_and_check_passthrough(result_df)
    return [
        [to_span_tuples(row[f"{name}_passages"]) for row in rows]
        for name in ("removed", "shared")
    ]


@pytest.mark.parametrize("group_size", [2, 1024])
def test_finds_duplicates_despite_interleaved_partial_quotes(spark, group_size):
    words = split_words(generate_text("quoted", 60))
    edited_words = [*words[:30], "changed", *words[31:]]

    def make_partial_quotes(seed):
        parts = (
            " ".join([*words[i : i + 20], generate_text((seed, i), 9)])
            for i in range(0, 60, 15)
        )
        return " ".join(parts)

    texts = [
        make_partial_quotes(0),
        " ".join(words),
        make_partial_quotes(1),
        " ".join(words),
        make_partial_quotes(2),
        " ".join(edited_words),
    ]
    removed, shared = get_passage_spans(
        spark, texts, PassageSearchConfig(group_size=group_size)
    )
    assert removed == [[], [], [], [(0, 60)], [], [(0, 60)]]
    assert shared == [[], [(0, 60)]] * 3


@pytest.mark.parametrize("group_size", [4, 1024])
def test_removes_variant_whose_only_match_is_a_middle_document(spark, group_size):
    def make_variant(replacements):
        return " ".join(
            replacements.get(i, word)
            for i, word in enumerate(split_words(generate_text("form", 50)))
        )

    texts = [make_variant({10: f"a{n}", 25: f"b{n}"}) for n in range(30)]
    texts.append(make_variant({10: "a15", 25: "b15", 40: "c"}))
    removed, shared = get_passage_spans(
        spark, texts, PassageSearchConfig(group_size=group_size)
    )
    assert removed == [[]] * 30 + [[(0, 50)]]
    assert [n for n, spans in enumerate(shared) if spans] == [15, 30]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 1),
            st.integers(0, 3),
            st.booleans(),
            st.lists(st.integers(0, 6) | st.integers(0, 200), min_size=6, max_size=14),
        ),
        min_size=1,
        max_size=8,
    ).map(sorted),
    st.integers(1, 6),
    st.sampled_from([30, 50, 80, 100]),
)
def test_marked_shingles_match_brute_force_within_each_tile(
    windows, length, threshold_pct
):
    tiles, ranks, has_copies, texts = zip(*windows)
    offsets = lengths_to_offsets([len(text) for text in texts])
    runs = [
        (n, offsets[n] + i, text[i : i + length])
        for n, text in enumerate(texts)
        for i in range(len(text) - length + 1)
    ]
    duplicate_positions = set()
    shared_positions = set()
    for (n, start, left_run), (m, _, right_run) in product(runs, runs):
        intersection, union = set(left_run) & set(right_run), set(left_run) | set(
            right_run
        )
        if tiles[n] == tiles[m] and 100 * len(intersection) >= threshold_pct * len(
            union
        ):
            positions = [
                start + i
                for i, shingle in enumerate(left_run)
                if shingle in intersection
            ]
            if (
                left_run[positions[-1] - start]
                in right_run[right_run.index(left_run[positions[0] - start]) :]
            ):
                positions = range(positions[0], positions[-1] + 1)
            if ranks[m] < ranks[n]:
                duplicate_positions.update(positions)
            if ranks[m] != ranks[n] or has_copies[m]:
                shared_positions.update(positions)

    shingles = RaggedArray(np.concatenate(texts).astype(np.uint32), offsets)
    masks = mark_similar_shingles(
        shingles, *map(np.array, (tiles, ranks, has_copies)), length, threshold_pct
    )
    assert [set(np.flatnonzero(mask)) for mask in masks] == [
        duplicate_positions,
        shared_positions,
    ]


def mark_similar_shingles_in_tile(texts):
    shingles = RaggedArray(
        np.concatenate(texts).astype(np.uint32),
        lengths_to_offsets(list(map(len, texts))),
    )
    ranks = np.arange(len(texts))
    return mark_similar_shingles(shingles, 0 * ranks, ranks, ranks < 0, 46, 80)


def test_near_duplicate_requires_few_run_comparisons(monkeypatch):
    original_verify = similar_runs._CandidateRuns._verified
    pair_counts = []

    def verify_spy(self, run, kind):
        pair_counts.append(len(run))
        return original_verify(self, run, kind)

    monkeypatch.setattr(similar_runs._CandidateRuns, "_verified", verify_spy)
    source = np.arange(1000)
    duplicate_mask, shared_mask = mark_similar_shingles_in_tile(
        [source, np.delete(source, range(20, 1000, 40))]
    )
    assert duplicate_mask.tolist() == [False] * 1000 + [True] * 975
    assert shared_mask.all()
    assert sum(pair_counts) < 400


def test_deduplicates_candidate_runs_that_differ_only_in_repeat_count():
    repeated_shingles = RaggedArray(
        np.repeat(np.uint32([1, 2]), 60), lengths_to_offsets([120])
    )
    assert (
        len(
            similar_runs._CandidateRuns(
                repeated_shingles, np.zeros(1, int), 46, 80
            ).example
        )
        == 3
    )


def test_only_one_temp_table_remains_during_tile_verification(spark, monkeypatch):
    active_tables = []
    active_counts = []
    original_verify = passages._verify

    @contextmanager
    def spooled_spy(df):
        with spooled(df) as spooled_df:
            active_tables.append(df.columns)
            yield spooled_df
            active_tables.remove(df.columns)

    def verify_spy(tiles_df, config):
        active_counts.append(len(active_tables))
        return original_verify(tiles_df, config)

    monkeypatch.setattr("hushroute.llm.corpus.spooled", spooled_spy)
    monkeypatch.setattr(passages, "_verify", verify_spy)
    assert get_passage_spans(spark, [generate_text("twice", 60)] * 2)[0] == [
        [],
        [(0, 60)],
    ]
    assert active_counts == [1]


def test_fully_removes_periodic_duplicates_of_different_lengths(spark):
    line = split_words(generate_text("line", 10))
    verse = split_words(generate_text("verse", 7))
    texts = [
        line * 6,
        line * 100,
        verse * 90,
        verse[3:] + verse * 8,
        ["ha"] * 50,
        ["ha"] * 700,
    ]
    removed, shared = get_passage_spans(spark, map(" ".join, texts))
    assert removed == [[], [(0, 1000)], [], [(0, 60)], [], [(0, 700)]]
    assert shared == [[(0, len(text))] for text in texts]


def test_empty_input_returns_no_rows_and_invalid_config_raises(spark):
    assert (
        collect_and_check_passthrough(
            remove_duplicate_passages(make_documents_df(spark, []))
        )
        == []
    )
    with pytest.raises(ValueError):
        PassageSearchConfig(votes=9)


def test_deduplicated_passages_query_removes_exact_duplicates_and_preserves_unique_text(
    spark, corpus, texts
):
    result = (
        queries.deduplicated_passages(spark, corpus.path).orderBy("doc_id").collect()
    )
    seen_runs = set()
    seen_shingles = set()
    duplicate_count = 0
    missed_count = 0
    for row, text in zip(result, texts.values(), strict=True):
        removed = {
            position for span in row.removed_passages for position in range(*span)
        }
        runs, shingles = list(map(hash, make_shingles(text, 50))), make_shingles(text)
        duplicate_positions = {
            i + j for i, run in enumerate(runs) if run in seen_runs for j in range(50)
        }
        duplicate_count = duplicate_count + len(duplicate_positions)
        missed_count = missed_count + len(duplicate_positions - removed)
        assert split_words(row.text) == [
            w for i, w in enumerate(split_words(text)) if i not in removed
        ]
        for start, end in row.removed_passages:
            assert {shingles[start], shingles[end - 5]} <= seen_shingles
        assert removed or row.text == text
        seen_runs.update(runs)
        seen_shingles.update(shingles)
    assert missed_count < 0.01 * duplicate_count
