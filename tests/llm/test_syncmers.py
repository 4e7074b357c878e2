"""Tests that fingerprint anchors are a text's closed syncmers, regardless of surrounding text."""

import struct
from base64 import b64decode
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hushroute.bounded import create_local_df
from hushroute.llm.syncmers import compare_fingerprints, fingerprint, with_fingerprints
from hushroute.llm.texts import TextBlock
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    generate_text,
    make_documents_df,
)

K, S = 32, 5


def closed_syncmers(text):
    content = (text or "").encode()
    hashes = [
        value % 2**32
        for value in TextBlock(pa.array([content])).rolling_hashes(S).tolist()
    ]
    hash_windows = (
        hashes[start : start + K - S + 1] for start in range(len(content) - K + 1)
    )
    starts = [
        start
        for start, window in enumerate(hash_windows)
        if min(window) in (window[0], window[-1])
    ]
    if content and not starts:
        return {0: content}
    return {start: content[start : start + K] for start in starts}


def test_anchors_match_closed_syncmers_regardless_of_context(spark):
    passage = generate_text("passage", 60)
    rows = [
        *EDGE_CASE_ROWS,
        (1, passage),
        (2, f"{generate_text(2, 7)}{passage}!"),
        (3, passage[:K]),
    ]
    fingerprinted_rows = collect_and_check_passthrough(
        with_fingerprints(make_documents_df(spark, rows), K, S)
    )
    assert len(fingerprinted_rows) == len(rows)
    hash_by_kmer = {}
    for row in fingerprinted_rows:
        anchors = list(struct.iter_unpack("<BI", b64decode(row["fingerprint"])))
        expected = closed_syncmers(row["text"])
        assert list(accumulate(gap for gap, _ in anchors)) == list(expected)
        for (gap, anchor_hash), kmer in zip(anchors, expected.values()):
            assert gap <= K - S
            assert hash_by_kmer.setdefault(kmer, anchor_hash) == anchor_hash
    assert len(set(hash_by_kmer.values())) >= len(hash_by_kmer) - 2
    assert set(closed_syncmers(passage).values()) <= set(
        closed_syncmers(rows[-2][1]).values()
    )


def test_compare_fingerprints_returns_similarity_and_offset(spark):
    a, b, c = (generate_text(seed, 400) for seed in "abc")
    pairs = {
        "equal": (a, a),
        "unrelated": (a, b),
        "half": (a + b, a + c),
        "moved": (a, "123456789" + a),
        "empty": (None, ""),
        "one empty": ("x", None),
        "tiny": ("x", "x"),
        "stutter": ("ha " * 200, "ha " * 400),
    }
    rows = [(name, *pair) for name, pair in pairs.items()]
    pairs_df = create_local_df(spark, rows, "name string, a string, b string")
    comparison_col = compare_fingerprints(fingerprint(col("a")), fingerprint(col("b")))
    actual = {
        name: tuple(match)
        for name, match in pairs_df.select("name", comparison_col).collect()
    }
    assert actual == {
        "equal": (1.0, 0),
        "unrelated": (0.0, None),
        "half": (pytest.approx(1 / 3, abs=0.05), 0),
        "moved": (pytest.approx(1, abs=0.02), 9),
        "empty": (1.0, None),
        "one empty": (0.0, None),
        "tiny": (1.0, 0),
        "stutter": (pytest.approx(0.5, abs=0.03), 0),
    }


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert (
        collect_and_check_passthrough(with_fingerprints(make_documents_df(spark, [])))
        == []
    )
    with pytest.raises(ValueError):
        fingerprint(col("text"), k=5, s=5)
