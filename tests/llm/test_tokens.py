"""Tests that the cached encoder matches the tokenizer and that token stores round-trip."""

import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from hushroute.llm import queries, tokens
from hushroute.llm.token_store import read_token_store, write_token_store
from tests.llm.documents import EDGE_CASE_ROWS, generate_text, make_documents_df
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\n\n", "\r\n", "\t", "\x00", "\x1c", "\x85", " ", " "),
    *("᠎", " ", " ", " ", "　", ".", ",", "...", "'", "'s", "'ll", "!"),
    *(
        "a",
        "the",
        "The",
        " the",
        "\nÀ",
        " ώЀ",
        "***",
        "/",
        "-",
    ),
    *("é", "à", "ö", "日本", "\U0001f695", "42", "<|endoftext|>", "x" * 23),
]
TEXT = (
    st.none() | st.text(max_size=20) | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tokens.Encoder(vocabulary.read_text("utf-8"), end_id=7)


@settings(deadline=None, database=None, max_examples=400)
@given(texts=st.lists(TEXT, min_size=1, max_size=5))
def test_cached_encoder_matches_tokenizer(encoder, encode, texts):
    token_ids = encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
    assert token_ids == [[*encode(text), 7] for text in texts]


def test_encoder_handles_full_cache_and_invalid_utf8(vocabulary, encode, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BITS", 3)
    small_cache_encoder = tokens.Encoder(vocabulary.read_text("utf-8"), end_id=7)
    # The last input is deliberately invalid UTF-8.
    for content in [
        generate_text(1, 500).encode(),
        generate_text(2, 500).encode(),
        b"cut \xc3 short \xff",
    ]:
        expected = [*encode(content.decode(errors="replace")), 7]
        assert (
            small_cache_encoder.encode(pa.array([content])).values.tolist() == expected
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokens.resolve_tokenizer_path("word_bpe_49k.json")
    text = "Hello,  World.\nAgain"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    actual = tokens.Encoder(path.read_text("utf-8"), end_id=7).encode(
        pa.array([text, None])
    )
    assert actual.to_arrow().to_pylist() == [[*expected, 7], [7]]


def test_edge_case_rows_round_trip_with_contiguous_offsets(
    spark, tmp_path, vocabulary, encode
):
    rows = [*EDGE_CASE_ROWS, *[(5, "a much repeated row")] * 50]
    write_token_store(
        make_documents_df(spark, rows), str(tmp_path), vocabulary, end_id=0, shards=5
    )
    stored_rows = collect_rows(read_token_store(spark, str(tmp_path)).orderBy("start"))
    doc_ids, offsets, token_counts, token_ids = zip(*stored_rows)
    assert_same_rows(
        zip(doc_ids, token_ids), [(doc_id, [*encode(text), 0]) for doc_id, text in rows]
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert list(token_counts) == list(map(len, token_ids))
    assert list(offsets) == [0, *accumulate(token_counts)][:-1]


def test_orc_files_have_stripes_rle_row_indexes_and_bloom_filters(
    spark, tmp_path, vocabulary
):
    docs = spark.range(6000).selectExpr(
        "id * 2 AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_token_store(
        docs, str(tmp_path), vocabulary, 0, 2, stripe_bytes=1 << 16, rows_per_index=1000
    )
    paths = sorted((tmp_path / "tokens").glob("*.orc"))
    doc_ids = np.concatenate([orc.ORCFile(path).read(["doc_id"])[0] for path in paths])
    assert len(paths) == 2 and doc_ids.tolist() == list(range(0, 12_000, 2))
    assert orc.ORCFile(paths[0]).nstripes > 1

    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(paths[0])), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )

    def count_rows_scanned(doc_id):
        lookup_df = spark.read.orc(str(tmp_path / "tokens")).where(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_rows_scanned(4000) <= 1000
    assert count_rows_scanned(4001) == 0


def test_store_allows_empty_input_and_rejects_overwrite_or_incomplete_read(
    spark, tmp_path, vocabulary
):
    write_token_store(make_documents_df(spark, []), str(tmp_path), vocabulary, end_id=0)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_token_store(
            make_documents_df(spark, []), str(tmp_path), vocabulary, end_id=0
        )
    (tmp_path / "_store.json").unlink()
    with pytest.raises(ValueError, match="not a finished"):
        read_token_store(spark, str(tmp_path))


def test_stored_tokens_query_matches_tokenizer(spark, corpus, texts, encode):
    token_ids = [np.array([*encode(text), 0], "<u4") for text in texts.values()]
    spans = pairwise([0, *accumulate(map(len, token_ids))])
    expected = [
        (doc_id, start, end - start, zlib.crc32(ids))
        for doc_id, (start, end), ids in zip(texts, spans, token_ids)
    ]
    assert_same_rows(queries.stored_tokens(spark, corpus.path), expected)
