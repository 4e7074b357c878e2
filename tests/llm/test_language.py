"""Tests for language identification on held-out rows and rejection of unseen languages."""

import zlib

import pytest

from hushroute.llm import queries
from hushroute.llm.language import fit_language_model, identify_language
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    generate_text,
    make_documents_df,
)

# The synthetic language "two" uses two scripts, which a single centroid would represent poorly.
LANGUAGE_SYLLABLES = [
    ("one", "ka lo mi ne su tra".split()),
    ("two", "sch ei ung ber zu pf".split()),
    ("two", "ша ей унг бер цу пф".split()),
]


def make_samples(start_id, count):
    return [
        (
            n,
            generate_text(n, 3 + n % 90, syllables=LANGUAGE_SYLLABLES[n % 3][1]),
            LANGUAGE_SYLLABLES[n % 3][0],
        )
        for n in range(start_id, start_id + count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "null text"),
        (2, "12 + 3", "no letter"),
        (None, "unlabelled", None),
    ]
    rows = make_samples(0, 300) + make_samples(0, 1) * 200 + invalid_rows
    return fit_language_model(
        make_documents_df(spark, rows, "lang string"), 3, examples_per_language=60
    )


def test_identifies_language_of_new_texts_in_either_script(spark, model):
    assert set(model.languages) == {"one", "two"} and model.languages.count("two") > 1
    for row in collect_and_check_passthrough(
        identify_language(
            make_documents_df(spark, make_samples(1000, 150), "lang string"), model
        )
    ):
        assert row["lang_pred"] == row["lang"] and not row["rejected"]
        assert row["score"] > 0.85 or len(row["text"]) < 300


def test_rejects_unseen_languages(spark, model):
    unseen_syllables = ["qo wy xi jav od".split(), "日 本 語 の 文".split()]
    rows = [
        (n, generate_text(n, 5 + 10 * n, syllables=unseen_syllables[n % 2]))
        for n in range(10)
    ]
    assert all(
        row["rejected"]
        for row in collect_and_check_passthrough(
            identify_language(make_documents_df(spark, rows), model)
        )
    )


def test_edge_case_rows_are_undetermined_only_without_letters(spark, model):
    mixed_text = generate_text(
        1, 200, syllables=LANGUAGE_SYLLABLES[0][1]
    ) + generate_text(2, 20_000, syllables=LANGUAGE_SYLLABLES[1][1])
    rows = [*EDGE_CASE_ROWS, (1, "42 - ٣ € …"), (2, mixed_text)]
    predictions = collect_and_check_passthrough(
        identify_language(make_documents_df(spark, rows), model)
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in model.languages and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
        assert row["doc_id"] != 2 or row["lang_pred"] == "two"


def test_fit_and_predict_handle_empty_input(spark):
    empty_df = make_documents_df(spark, [], "lang string")
    empty_model = fit_language_model(empty_df)
    assert collect_and_check_passthrough(identify_language(empty_df, empty_model)) == []
    assert (
        identify_language(make_documents_df(spark, [(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_document_languages_query_is_accurate_on_held_out_documents(spark, corpus):
    labels = dict(corpus.rows("SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, corpus.path).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels)
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.99 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)
