"""Tests that the sieve flags exactly the duplicate keys, for any number of shuffle rounds."""

from collections import Counter
from functools import partial

import pyarrow as pa
import pytest

from hushroute.llm import sieve
from hushroute.llm.corpus import to_keyed_texts
from hushroute.llm.jaccard import shingle_sets
from tests.llm.documents import EDGE_CASE_ROWS, generate_text, make_documents_df


@pytest.mark.parametrize("fan_out", [4096, 3])
def test_shared_keys_match_brute_force(spark, monkeypatch, fan_out):
    monkeypatch.setattr(sieve, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(sieve, "KEYS_PER_BUCKET", 3000)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, f"on every page {generate_text(n, 30)}") for n in range(200)),
    ]
    texts_df = to_keyed_texts(make_documents_df(spark, rows))
    extract_bigrams = partial(shingle_sets, width=2)
    shared_tags_df = sieve.find_shared_tags(texts_df, extract_bigrams, bytes_per_key=6)
    result = texts_df.join(
        shared_tags_df, sieve.owner() == shared_tags_df.owner, "left"
    ).toArrow()

    keys = extract_bigrams(pa.array(result["text"].to_pylist()))
    key_counts = Counter(keys.values.tolist())
    assert len(result) == len(rows)
    assert sieve.is_shared(keys, result["tags"]).tolist() == [
        key_counts[key] > 1 for key in keys.values
    ]
