"""Tests that the filtered Jaccard similarity join finds each matching pair exactly once."""

import random
from itertools import combinations

import pytest

from hushroute.bounded import create_local_df
from hushroute.llm import queries, queries_sql
from hushroute.llm.components import find_component_roots
from hushroute.llm.corpus import scratch_tables
from hushroute.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    with_components,
)
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    apply_random_edits,
    generate_text,
    make_shingles,
    make_documents_df,
    split_words,
)
from tests.support import assert_same_rows


def compare_all_pairs(rows, width, threshold_pct):
    shingle_sets = [
        set(make_shingles(t, max(1, min(width, len(split_words(t)))))) for _, t in rows
    ]
    components = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= threshold_pct * (
            len(a) + len(b) - overlap
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    for (doc_id, _), shingles, component, degree in zip(
        rows, shingle_sets, components, degrees
    ):
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None), degree


def make_near_duplicates():
    base_text = generate_text("base", 150)
    chain_words = generate_text("chain", 400, per_line=400).split()
    rng = random.Random(0)
    texts = [
        *(apply_random_edits(base_text, n, n % 4) for n in range(60)),
        # Only adjacent sliding windows can match; the 49-word ones have exactly 80% similarity.
        *(" ".join(chain_words[start : start + 49]) for start in range(0, 150, 5)),
        *(" ".join(chain_words[start : start + 48]) for start in range(250, 300, 5)),
        *(
            " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 14)))
            for _ in range(80)
        ),
        *("Few Words", "few\twords\n", "few words more", "ÄRGER", "ärger", "x"),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "similarity, count_links",
    [
        (SimilarityConfig(block_shingles=1500), True),
        (SimilarityConfig(shingle_words=1, percent=55, block_shingles=50), True),
        (SimilarityConfig(block_shingles=300), False),
    ],
)
def test_links_and_components_match_brute_force(spark, similarity, count_links):
    rows = make_near_duplicates()
    actual = collect_and_check_passthrough(
        with_components(make_documents_df(spark, rows), similarity, count_links).drop(
            "text"
        )
    )
    expected = compare_all_pairs(rows, similarity.shingle_words, similarity.percent)
    assert_same_rows(
        [tuple(row.values()) for row in actual],
        [row if count_links else row[:-1] for row in expected],
    )


def test_deduplication_keeps_one_row_per_component(spark):
    base_text = generate_text("base", 200)
    expected = [
        (1, base_text),
        (4, generate_text(4, 50)),
        (4, generate_text(5, 50)),
        (6, None),
        (7, ""),
        (None, "alone"),
    ]
    duplicates = [
        (1, base_text),
        (2, base_text),
        (3, apply_random_edits(base_text, 3, 1)),
        (None, base_text),
        (6, None),
    ]
    actual = collect_and_check_passthrough(
        drop_near_duplicates(make_documents_df(spark, duplicates + expected))
    )
    assert_same_rows([tuple(row.values()) for row in actual], expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_passthrough(with_components(make_documents_df(spark, [])))
        == []
    )


def test_long_path_forms_single_component(spark):
    nodes = random.Random(0).sample(range(1, 201), 200)
    edges = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (300, 300), (302, 301)], "a long, b long"
    )
    with scratch_tables(spark) as store:
        expected = [*((node, 1) for node in range(2, 201)), (302, 301)]
        assert_same_rows(find_component_roots(edges.repartition(7), store), expected)


def test_near_duplicates_query_matches_reference_sql(spark, corpus):
    actual = queries.near_duplicates(spark, corpus.path)
    assert actual.columns == corpus.columns(queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL)
    assert_same_rows(actual, corpus.rows(queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL))
