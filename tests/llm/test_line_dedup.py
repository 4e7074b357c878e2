"""Tests for patience diff alignment and removal of duplicate line blocks from later documents."""

import random
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from hushroute.llm import queries
from hushroute.llm.line_dedup import remove_duplicate_lines
from hushroute.llm.patience import find_aligned_blocks, find_shared_blocks
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    generate_text,
    to_contiguous_ranges,
    to_span_tuples,
    make_documents_df,
)
from tests.support import assert_same_rows

ITEMS = st.lists(st.integers(0, 9), max_size=20)
DISTINCT_ITEMS = st.lists(st.integers(0, 15), unique=True)


def longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_item in left:
        prev_lengths = lengths.copy()
        for j, right_item in enumerate(right):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if left_item == right_item
                else max(lengths[j], prev_lengths[j + 1])
            )
    return lengths[-1]


@settings(deadline=None, database=None)
@given(ITEMS, ITEMS)
def test_aligned_blocks_match_and_are_ordered_on_both_sides(left, right):
    prev_end = None
    for i, j, length in find_aligned_blocks(left, right):
        assert length > 0 and left[i : i + length] == right[j : j + length]
        assert prev_end is None or (
            i >= prev_end[0] and j >= prev_end[1] and (i, j) != prev_end
        )
        prev_end = i + length, j + length


@settings(deadline=None, database=None)
@given(DISTINCT_ITEMS, DISTINCT_ITEMS)
def test_unique_items_align_as_a_longest_common_subsequence(left, right):
    aligned_length = sum(length for *_, length in find_aligned_blocks(left, right))
    assert aligned_length == longest_common_subsequence(left, right)


@settings(deadline=None, database=None)
@given(ITEMS, ITEMS)
def test_shared_blocks_cover_each_shared_item_once(left, right):
    blocks = list(find_shared_blocks(left, right))
    assert set(find_aligned_blocks(left, right)) <= set(blocks)
    assert all(left[i : i + length] == right[j : j + length] for i, j, length in blocks)
    positions = [i + offset for i, _, length in blocks for offset in range(length)]
    assert positions == [i for i, item in enumerate(left) if item in right]


def test_alignment_prefers_unique_lines_over_repeated_lines():
    assert find_aligned_blocks([1, 0, 0, 0, 7, 2], [3, 7, 0, 0, 0, 4]) == [(4, 1, 1)]
    assert find_aligned_blocks([1, 0, 2, 7, 3, 0], [0, 7, 0, 4]) == [
        (1, 0, 1),
        (3, 1, 1),
        (5, 2, 1),
    ]


def test_removes_duplicate_blocks_from_later_documents(spark):
    a, b, c, d, notice = (generate_text(seed, 12) for seed in "abcde")
    short_lines = [f"item number {n}" for n in range(5)]
    cases = {
        1: ([a, b, "", c, "Yes.", *short_lines], None),
        2: ([a, b, "", c, "Yes.", *short_lines], [""]),
        3: (["own", b, "", c, "more"], ["own", "more"]),
        4: (["mine", c], ["mine"]),
        5: ([a, "last", ""], ["last", ""]),
        6: (["Yes.", d, short_lines[0], " " * 80], None),
        7: (["top", *short_lines, " " * 80], ["top", " " * 80]),
        8: ([a.upper(), f"{b} "], None),
        9: ([c, "between", a, a], ["between"]),
        100: ([notice, "Menu"], None),
        **{
            n: ([notice, f"page {n}", "Menu"], [f"page {n}", "Menu"])
            for n in range(101, 160)
        },
    }
    rows = [(n, "\n".join(input_lines)) for n, (input_lines, _) in cases.items()]
    expected = [
        (n, "\n".join(expected_lines or input_lines))
        for n, (input_lines, expected_lines) in cases.items()
    ]
    # Among the edge-case rows, only the copy with a null ID duplicates an earlier document.
    expected += [
        (None, "") if row == (None, generate_text("one id", 70)) else row
        for row in EDGE_CASE_ROWS
    ]

    result = collect_and_check_passthrough(
        remove_duplicate_lines(make_documents_df(spark, rows + EDGE_CASE_ROWS))
    )
    assert_same_rows([(row["doc_id"], row["text"]) for row in result], expected)
    removed = {row["doc_id"]: to_span_tuples(row["removed_lines"]) for row in result}
    assert (removed[1], removed[2], removed[3]) == ([], [(0, 10)], [(1, 4)])


def get_removed_line_spans(spark, documents):
    result_df = remove_duplicate_lines(
        make_documents_df(spark, enumerate(map("\n".join, documents)))
    )
    return [
        to_span_tuples(row["removed_lines"])
        for row in collect_and_check_passthrough(result_df.orderBy("doc_id"))
    ]


def test_removes_block_whose_lines_first_appear_in_separate_documents(spark):
    rare_block, frequent_block = (
        [f"{name} {n}".ljust(25, ".") for n in range(5)] for name in "ab"
    )
    first_occurrences = [
        *([line] for line in rare_block + frequent_block),
        rare_block,
        frequent_block,
    ]
    removed = get_removed_line_spans(
        spark, first_occurrences + [rare_block] * 3 + [frequent_block] * 30
    )
    assert removed == [[]] * 12 + [[(0, 5)]] * 33


def test_removed_blocks_match_brute_force(spark):
    rng = random.Random(0)
    line_pool = [
        "",
        "  ",
        *(letter * size for letter in "ab" for size in (3, 9, 15, 20, 25, 45)),
    ]
    documents = [rng.choices(line_pool, k=rng.randint(1, 14)) for _ in range(120)]
    seen = set()
    for n, (lines, actual) in enumerate(
        zip(documents, get_removed_line_spans(spark, documents))
    ):
        blocks = {
            (start, end): tuple(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
            if sum(len(line.strip()) for line in lines[start:end]) >= 40
        }
        expected = {
            i for span, block in blocks.items() if block in seen for i in range(*span)
        }
        assert actual == to_contiguous_ranges(expected)
        for earlier_doc in documents[:n]:
            shared_spans = {
                (i, i + length)
                for i, _, length in find_shared_blocks(lines, earlier_doc)
            }
            assert all(
                expected.issuperset(range(*span))
                for span in shared_spans & blocks.keys()
            )
        seen.update(blocks.values())


def test_exactly_one_of_two_texts_with_same_id_keeps_shared_block(spark):
    block = generate_text("block", 24)
    result_df = remove_duplicate_lines(
        make_documents_df(spark, [(1, f"a\n{block}"), (1, f"b\n{block}")])
    )
    assert sorted(
        block in row["text"] for row in collect_and_check_passthrough(result_df)
    ) == [False, True]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_passthrough(
            remove_duplicate_lines(make_documents_df(spark, []))
        )
        == []
    )


def test_deduplicated_lines_query_removes_only_duplicates_with_high_recall_on_long_lines(
    spark, corpus, texts
):
    results = {
        row.doc_id: row
        for row in queries.deduplicated_lines(spark, corpus.path).collect()
    }
    assert results.keys() == texts.keys()
    seen, duplicate_count, missed_count = set(), 0, 0
    for doc_id, text in texts.items():
        lines = text.split("\n")
        removed_indices = {
            n for start, end in results[doc_id].removed_lines for n in range(start, end)
        }
        removed = {lines[n] for n in removed_indices}
        assert removed <= seen
        assert results[doc_id].text == "\n".join(
            x for n, x in enumerate(lines) if n not in removed_indices
        )
        long_duplicates = {
            line for line in seen.intersection(lines) if len(line.strip()) >= 40
        }
        duplicate_count = duplicate_count + len(long_duplicates)
        missed_count = missed_count + len(long_duplicates - removed)
        seen.update(lines)
    assert missed_count < 0.01 * duplicate_count
