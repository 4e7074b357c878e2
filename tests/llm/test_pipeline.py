"""Tests that each pipeline stage's output feeds the next, for edge-case rows and a full corpus."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from hushroute.bounded import create_local_df
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    apply_random_edits,
    generate_text,
    make_documents_df,
)
from tests.support import assert_same_rows

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars bigint"


def write_tables(spark, data_dir, rows, labels):
    docs_df = make_documents_df(spark, rows, EXTRA_COLUMNS_SCHEMA)
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = create_local_df(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return docs_df


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, encode, monkeypatch
):
    one_line = generate_text("one line", 200, per_line=200)
    block = generate_text("block", 24)
    texts = {
        n: generate_text(n, 60).upper() if n % 5 == 0 else generate_text(n, 60)
        for n in range(60)
    }
    texts |= {100: one_line, 101: apply_random_edits(one_line, 1, 1), 102: texts[1]}
    texts |= {
        103: f"{generate_text(103, 30)}\n{block}",
        104: f"{block}\n{generate_text(104, 30)}",
    }
    rows = [(n, text, "xx", f"source {n % 3}", len(text)) for n, text in texts.items()]
    rows += [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    docs_df = write_tables(
        spark, tmp_path, rows, [(n, int(n % 5 > 0)) for n in range(40)]
    )

    packed_df = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "stages")
    )
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "stages" / name))
        for name, _ in corpus_pipeline.STAGES[:4]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered_rows, line_deduped_rows, doc_deduped_rows, resampled_rows = (
        [tuple(r.values()) for r in collect_and_check_passthrough(df)]
        for df in stage_dfs
    )

    rejected_ids = {*range(0, 60, 5), *range(9001, 9008)}
    assert_same_rows(
        filtered_rows, [row for row in rows if row[0] not in rejected_ids and row[1]]
    )
    trimmed_row = (
        104,
        generate_text(104, 30),
        "xx",
        "source 2",
        len(generate_text(104, 30)),
    )
    changed_docs = {
        (102, texts[1]),
        (104, texts[104]),
        (None, generate_text("one id", 70)),
    }
    assert_same_rows(
        line_deduped_rows,
        [trimmed_row, *(row for row in filtered_rows if row[:2] not in changed_docs)],
    )
    assert_same_rows(
        doc_deduped_rows, {row for row in line_deduped_rows if row[0] != 101}
    )
    assert (
        set(resampled_rows) < set(doc_deduped_rows)
        and max(Counter(resampled_rows).values()) > 1
    )

    token_counts = Counter()
    for piece in packed_df.collect():
        token_counts.update(
            (piece.doc_id, token) for token in np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert token_counts == Counter(
        (row[0], token) for row in resampled_rows for token in [*encode(row[1]), 2]
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    resumed_df = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "stages")
    )
    assert resumed_df.count() == packed_df.count()
    with pytest.raises(ValueError, match="other parameters"):
        corpus_pipeline.run_pipeline(spark, "elsewhere", str(tmp_path / "stages"))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_line_dedup_stage_preserves_already_empty_rows(spark):
    rows = [
        (1, None, None, None, None),
        (2, "", "xx", "a", 7),
        (None, " \n", None, None, 2),
    ]
    result = collect_and_check_passthrough(
        corpus_pipeline.dedup_lines(
            spark, make_documents_df(spark, rows, EXTRA_COLUMNS_SCHEMA), "unused"
        )
    )
    assert_same_rows([tuple(row.values()) for row in result], rows)
