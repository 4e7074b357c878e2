"""Tests that BWT merging matches a naive suffix sort and substring removal matches brute force."""

from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hushroute.llm import bwt, queries
from hushroute.llm.repeats import ShardingConfig, remove_duplicate_substrings
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    apply_random_edits,
    generate_text,
    to_contiguous_ranges,
    to_span_tuples,
    make_documents_df,
)
from tests.support import assert_same_rows

SHARD = st.lists(st.sampled_from([b"\x00", b"a", b"ab" * 9, b"\xff"]), max_size=30).map(
    b"".join
)


def without_repeats(texts, length):
    """Yield the duplicate byte ranges and the remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [hash(data[i : i + length]) for i in range(len(data) - length + 1)]
        for data in encoded_texts
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    for data, hashes in zip(encoded_texts, hashes_per_text):
        start_ranges = to_contiguous_ranges(
            start
            for start, window_hash in enumerate(hashes)
            if hash_counts[window_hash] > 1
        )
        removed = {
            position
            for start, end in start_ranges
            for position in range(start, end + length - 1)
        }
        yield to_contiguous_ranges(removed), bytes(
            byte for i, byte in enumerate(data) if i not in removed
        )


@settings(deadline=None, database=None)
@given(st.lists(SHARD, min_size=1, max_size=4), st.integers(1, 70))
def test_merge_sorts_all_suffixes_and_preserves_order_within_shards(shards, depth):
    merged = bwt.merge_bwt_shards(
        [bwt.compute_bwt(np.frombuffer(shard, np.uint8)) for shard in shards], depth
    )
    suffixes = [
        (n, shard[i:]) for n, shard in enumerate(shards) for i in range(len(shard) + 1)
    ]
    merged_suffixes = [suffixes[position] for position in merged.positions]
    prefixes = [suffix[:depth] for _, suffix in merged_suffixes]
    assert prefixes == sorted(prefixes)
    assert sorted(merged_suffixes, key=lambda entry: entry[0]) == sorted(suffixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert merged.common_prefixes.tolist() == expected_lcp


def test_bwt_matches_known_example():
    assert (
        bwt.compute_bwt(np.frombuffer(b"banana", np.uint8)).last.tobytes() == b"annbaa"
    )


@pytest.mark.parametrize(
    "length, sharding", [(400, ShardingConfig()), (40, ShardingConfig(2000, 3, 64, 4))]
)
def test_removed_bytes_match_brute_force(spark, length, sharding):
    passage = generate_text("passage", 150)
    letters = generate_text("letters", 400, syllables="abcdefghij")
    at_threshold = letters[:length]
    too_short = letters[-length + 1 :]
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (n, f"{generate_text(n, n)} {passage} {generate_text(-n, 30 - n)}")
            for n in range(1, 30)
        ],
        *[(100 + n, apply_random_edits(passage, n, 1)) for n in range(10)],
        *[
            (200, f"1{at_threshold}1"),
            (201, f"2{at_threshold}2"),
            (202, f"1{too_short}1"),
            (203, f"2{too_short}2"),
        ],
        *[(300, letters[500:700]), (301, letters[700:900]), (302, letters[500:900])],
        (400, f"é{letters[450:860]}é|©{letters[450:860]}è"),
        *[(600 + n, f"{n}" + "to and fro " * (40 + 7 * n)) for n in range(8)],
        (500, ("0123456" * 99)[: length + 7]),
    ]
    result = collect_and_check_passthrough(
        remove_duplicate_substrings(make_documents_df(spark, rows), length, sharding)
    )
    expected = without_repeats([text for _, text in rows], length)
    assert_same_rows(
        [
            (row["doc_id"], to_span_tuples(row["repeats"]), row["kept_bytes"])
            for row in result
        ],
        [
            (doc_id, *expected_values)
            for (doc_id, _), expected_values in zip(rows, expected)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_passthrough(
            remove_duplicate_substrings(make_documents_df(spark, []))
        )
        == []
    )


def test_repeated_bytes_query_matches_brute_force(spark, corpus, texts):
    expected = []
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(), without_repeats(texts.values(), 400)
    ):
        num_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_bytes(spark, corpus.path), expected)
