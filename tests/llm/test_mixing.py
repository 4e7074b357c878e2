"""Tests that resampling is Poisson-distributed, meets target shares and uses no Python UDFs."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from hushroute.bounded import create_local_df
from hushroute.llm import mixing, queries
from hushroute.llm.mixing import compute_sampling_rates, resample_documents
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents_df,
)
from tests.support import assert_count_near, assert_same_rows, collect_rows


def make_corpus_df(spark, num_rows, source_expr):
    return spark.range(num_rows).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )


def make_rates_df(spark, rates):
    return create_local_df(spark, rates.items(), "source string, rate double")


def test_copy_counts_follow_poisson_distribution(spark):
    resampled_df = resample_documents(
        make_corpus_df(spark, 20_000, "'a'"), make_rates_df(spark, {"a": 2.5})
    )
    histogram = Counter(
        count for _, count in collect_rows(resampled_df.groupBy("doc_id").count())
    )
    histogram[0] = 20_000 - histogram.total()
    for count in range(10):
        probability = math.exp(-2.5) * 2.5**count / math.factorial(count)
        assert_count_near(histogram[count], [probability] * 20_000)


def test_large_rate_does_not_underflow_or_skip_copy_indices(spark):
    resampled_df = resample_documents(
        make_corpus_df(spark, 200, "'a'"), make_rates_df(spark, {"a": 2500.0})
    )
    copy_stats_df = resampled_df.groupBy("doc_id").agg(
        count_distinct("copy"), F.max("copy") + 1
    )
    _, counts, end_indices = np.array(collect_rows(copy_stats_df)).T
    assert (counts == end_indices).all()
    assert counts.mean() == pytest.approx(2500, abs=15)
    assert counts.std() == pytest.approx(50, rel=0.2)


def test_source_shares_match_target_weights(spark):
    source_expr = "CASE WHEN id < 1000 THEN 'small' WHEN id < 2000 THEN 'left out' "
    docs_df = make_corpus_df(
        spark, 30_000, f"{source_expr} WHEN id > 5000 THEN 'large' END"
    )
    rates_df = compute_sampling_rates(
        docs_df, {"small": 2, "large": 1, None: 1, "absent": 9}, epochs=2.0
    )
    counts = dict(
        collect_rows(resample_documents(docs_df, rates_df).groupBy("source").count())
    )
    assert counts == pytest.approx(
        {"small": 30_000, "large": 15_000, None: 15_000}, rel=0.04
    )


def test_default_weights_upsample_small_sources_and_skip_empty_sources(spark):
    rows = [
        (1, "x" * 900, "large"),
        (2, "x" * 100, None),
        (3, "", "empty"),
        (4, None, "empty"),
    ]
    assert_same_rows(
        compute_sampling_rates(make_documents_df(spark, rows, "source string")),
        [
            ("large", 900, 0.75, 750 / 900),
            (None, 100, 0.25, 2.5),
            ("empty", 0, 0.0, 0.0),
        ],
    )
    with pytest.raises(ValueError):
        compute_sampling_rates(
            make_documents_df(spark, rows, "source string"), {"large": -1}
        )


def test_random_order_is_independent_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    docs_df = make_corpus_df(spark, 2000, "IF(id < 1500, 'a', NULL)")
    rates = {"a": 1.0, None: 3.0}
    baseline = collect_rows(resample_documents(docs_df, make_rates_df(spark, rates)))
    assert [row[-1] for row in baseline] == sorted(row[-1] for row in baseline)
    assert (
        abs(np.corrcoef([row[0] for row in baseline], range(len(baseline)))[0, 1]) < 0.1
    )
    assert (
        collect_rows(resample_documents(docs_df, make_rates_df(spark, rates), seed=1))
        != baseline
    )
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert (
        collect_rows(
            resample_documents(docs_df.repartition(5), make_rates_df(spark, rates))
        )
        == baseline
    )


def test_edge_case_rows_are_copied_unchanged(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS]
    docs_df = make_documents_df(spark, rows, "source string").withColumn(
        "copy", lit("replaced")
    )
    resampled_rows = collect_and_check_passthrough(
        resample_documents(docs_df, compute_sampling_rates(docs_df, epochs=15.0))
    )
    assert {
        (row["doc_id"], row["text"], row["source"]) for row in resampled_rows
    } == set(rows)
    assert set(
        Counter(row["copy"] for row in resampled_rows if row["doc_id"] == 9009).values()
    ) == {2}


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [], "source string")
    assert (
        collect_and_check_passthrough(
            resample_documents(docs_df, compute_sampling_rates(docs_df))
        )
        == []
    )


def test_source_mixture_query_samples_one_epoch_without_python_udfs(
    spark, corpus, texts, capsys
):
    resampled_df = queries.source_mixture(spark, corpus.path)
    rows = resampled_df.collect()
    assert all(row.text == texts[row.doc_id] for row in rows)
    assert len(rows) == pytest.approx(len(texts), rel=0.15)
    resampled_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
