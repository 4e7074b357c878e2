"""Tests that text statistics are exact and learned rules are short, readable and generalize."""

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, count, lit

from hushroute.bounded import create_local_df
from hushroute.llm import queries
from hushroute.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from hushroute.llm.quality import apply_quality_rules, fit_quality_rules
from hushroute.sources.tables import read_table
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    generate_text,
    make_documents_df,
    split_words,
)
from tests.support import assert_same_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_edge_case_statistics_match_reference(spark):
    phrase = generate_text("phrase", 9)
    text_at_threshold = f"{phrase} {generate_text(1, 42)} {phrase}"
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a\n\na\n \n \na \na\r\n<b>|#"),
        (2, text_at_threshold),
        (3, generate_text(3, 19)),
    ]
    result = collect_and_check_passthrough(
        apply_quality_rules(
            make_documents_df(spark, rows).withColumn("KEPT", lit(7)), []
        )
    )
    assert_same_rows(
        [(row["doc_id"], *(row[name] for name in BASE_COLUMNS)) for row in result],
        [(doc_id, *base_statistics(text)) for doc_id, text in rows],
    )
    assert all(row["kept"] is not row["base_failed"] for row in result)
    assert base_statistics(text_at_threshold)[::4] == (60, 18)


def test_learn_rules_finds_conjunction_and_prunes_label_noise():
    rng = np.random.default_rng(1)
    examples = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        (examples.a > 0.6) & (examples.b <= 0.3) | (examples.c > 0.9)
    ).to_numpy()
    rules = learn_rules(examples[:4000], true_labels[:4000] ^ (rng.random(4000) < 0.03))

    predictions = np.any([rule.holds(examples[4000:]) for rule in rules], axis=0)
    assert (predictions == true_labels[4000:]).mean() > 0.99
    assert sum(len(rule.conditions) for rule in rules) <= 8
    assert {"a", "b"} in [
        {condition.feature for condition in rule.conditions} for rule in rules
    ]


def test_constant_features_or_labels_produce_no_rules():
    examples = pd.DataFrame({"a": [1.0] * 6})
    assert learn_rules(examples, np.arange(6) < 3) == []
    assert learn_rules(examples.assign(a=range(6)), np.full(6, True)) == []


def test_returns_name_of_first_matching_rule(spark):
    lower_bound = Condition("id", True, 0.5)
    upper_bound = Condition("id", False, 1.0)
    rule_name_col = first_matching_rule(
        [Rule((lower_bound, upper_bound)), Rule((lower_bound,))], {"id": col("id")}
    )
    expected = [(0, None), (1, "id > 0.5 AND id <= 1"), (2, "id > 0.5")]
    assert_same_rows(spark.range(3).select("id", rule_name_col), expected)


def test_ignores_invalid_labels(spark):
    rows = [
        (n, generate_text(n, 40).upper() if n % 4 == 0 else generate_text(n, 40))
        for n in range(80)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(40)] * 2
    labels += [(None, 0), (41, None), (42, 0), (42, 1), (9001, 1), (12345, 0)]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    rules = fit_quality_rules(
        docs_df, create_local_df(spark, labels, LABELS_SCHEMA), max_examples=30
    )
    assert [str(rule).split()[:2] for rule in rules] == [["capital_share", ">"]]
    result_df = apply_quality_rules(make_documents_df(spark, rows), rules)
    assert_same_rows(
        result_df.select("doc_id", "kept"), [(n, n % 4 > 0) for n in range(80)]
    )


def test_empty_input_returns_no_rules_and_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert fit_quality_rules(docs_df, create_local_df(spark, [], LABELS_SCHEMA)) == []
    assert collect_and_check_passthrough(apply_quality_rules(docs_df, [])) == []


def test_rules_generalize_to_held_out_labels(spark, corpus):
    docs_df, labels_df = (
        read_table(spark, corpus.path, name) for name in ("documents", "labels")
    )
    rules = fit_quality_rules(docs_df, labels_df.where("doc_id % 3 > 0"))
    holdout_df = apply_quality_rules(docs_df, rules).join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    )
    rejection_rates = dict(
        holdout_df.groupBy("quality").agg(count("rejected_by") / count("*")).collect()
    )
    assert rejection_rates[0] >= 0.9 and rejection_rates[1] <= 0.03


def test_quality_rules_query_computes_statistics_for_every_document(
    spark, corpus, texts
):
    result_df = queries.quality_rules(spark, corpus.path).select(
        "doc_id", *BASE_COLUMNS
    )
    assert_same_rows(
        result_df, [(doc_id, *base_statistics(text)) for doc_id, text in texts.items()]
    )
