"""Tests for file source round trips and batch tables. All malformed input is synthetic."""

import pytest
from pyspark import StorageLevel

from hushroute.bounded import create_local_df
from hushroute.queries.stages import stage_round_trip
from hushroute.sources import files, schemas, stages
from hushroute.sources.batch_tables import BatchLog, UpsertTable, keep_latest_by
from hushroute.sources.visit_files import HEADER, read_visits_csv, restore_visit_files
from tests.support import assert_same_rows, count_rows_scanned, setting

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        " padded\t",
        "00100",
        "null",
        "\\N",
        "#",
        "택시",
        "\ufeffmark",
        "x" * 5000,
    ),
    *(",", '"', '""', '"a"', 'a"b,', "\\", 'a\\"', "\n", "\r", "a\r\nb", "a\r", "\x00"),
]


@pytest.mark.parametrize("fmt", stages.STAGE_FORMATS)
def test_every_format_round_trips_edge_case_strings(spark, tmp_path, fmt):
    rows = [(text, index, text) for index, text in enumerate(EDGE_CASE_STRINGS)] + [
        (None, None, None)
    ]
    df = create_local_df(spark, rows, "first string, number int, last string")
    stages.write_stage(df.limit(3), str(tmp_path), fmt)
    assert_same_rows(
        stages.write_stage(df.repartition(40, "first"), str(tmp_path), fmt), rows
    )


def write_trips(spark, data_dir, rows):
    create_local_df(spark, rows, schemas.NOISE_STAGE).write.parquet(
        f"{data_dir}/noisy_trips.parquet"
    )
    return str(data_dir)


def test_round_trip_scans_input_once(spark, tmp_path):
    rows = [(f"T{n}", 1, 2, "A", "B", "00100", "00001") for n in range(1000)]
    data_dir = write_trips(spark, tmp_path, rows)
    assert (
        len(rows)
        <= count_rows_scanned(spark, lambda: stage_round_trip(spark, data_dir))
        < 2 * len(rows)
    )


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_STRINGS, []], ids=["awkward", "nothing_usable"]
)
def test_round_trip_keeps_nulls_and_duplicates_and_drops_malformed_rows(
    spark, tmp_path, texts
):
    valid_rows = 2 * [
        (text, None, -n, text, text, "00100", "00000") for n, text in enumerate(texts)
    ]
    malformed_rows = [
        ("T", 1, 2, "A", "B", "00100", bits) for bits in (None, "", "100", "0010\n")
    ]
    assert_same_rows(
        stage_round_trip(
            spark, write_trips(spark, tmp_path, valid_rows + malformed_rows)
        ),
        [(fmt, *row) for fmt in stages.STAGE_FORMATS for row in valid_rows],
    )


def test_round_trip_persists_to_disk_only_and_unpersists_on_failure(
    spark, tmp_path, monkeypatch
):
    write_calls = []

    def failing_write_stage(df, path, fmt):
        write_calls.append((df, df.storageLevel))
        raise OSError("no space left")

    monkeypatch.setattr(stages, "write_stage", failing_write_stage)
    with pytest.raises(OSError, match="no space left"):
        stage_round_trip(spark, write_trips(spark, tmp_path, []))
    ((df, level_at_write),) = write_calls
    assert (level_at_write, df.storageLevel) == (
        StorageLevel.DISK_ONLY,
        StorageLevel.NONE,
    )


def test_csv_stage_without_embedded_newlines_is_splittable(spark, tmp_path):
    rows = [
        (text, text) for text in EDGE_CASE_STRINGS if not {"\n", "\r"} & set(text or "")
    ]
    df = create_local_df(spark, rows, "first string, last string").coalesce(1)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        stored_df = stages.write_stage(df, str(tmp_path), "csv")
        assert stored_df.rdd.getNumPartitions() > 1
        assert_same_rows(stored_df, rows)


def test_read_stage_rejects_missing_parts_and_requires_external_flag_without_markers(
    spark, tmp_path
):
    stages.write_stage(spark.range(1000, numPartitions=4), str(tmp_path))
    first_part, *other_parts = tmp_path.glob("part-*")
    for part in other_parts:
        part.unlink()
    with pytest.raises(ValueError, match="1 of its 4 parts"):
        stages.read_stage(spark, str(tmp_path), "id bigint", external=True)
    for marker in ("_stage.json", "_SUCCESS"):
        (tmp_path / marker).unlink()
    with pytest.raises(ValueError, match="not marked as finished"):
        stages.read_stage(spark, str(tmp_path), "id bigint")
    for path in (tmp_path, first_part):
        assert (
            stages.read_stage(spark, str(path), "id bigint", external=True).count()
            == 250
        )


def test_rejects_unknown_formats_and_missing_or_partially_written_stages(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="format"):
        stages.write_stage(spark.range(1), str(tmp_path), "xml")
    with pytest.raises(FileNotFoundError):
        stages.read_stage(spark, str(tmp_path / "absent"), schemas.ORIGIN_STAGE)
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(ValueError, match="half written"):
        stages.read_stage(spark, str(tmp_path), schemas.ORIGIN_STAGE)


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    def overwrite(rows):
        df = create_local_df(spark, rows, "size bigint, value string")
        return stages.overwrite_partitions(df, str(tmp_path / "sizes"), ["size"])

    assert overwrite([]).isEmpty()
    overwrite([(5, "old"), (15, "kept")])
    assert_same_rows(overwrite([(5, "new")]), [(5, "new"), (15, "kept")])


def test_malformed_csv_lines_keep_parseable_fields(spark, tmp_path):
    nulls = (None,) * 8
    cases = {
        "A,03,+4,w,7002,1,2,3,": ("A", 3, 4, "w", "7002", "1", "2", "3"),
        " B, 3,3.0,, 7002": (" B", None, None, None, " 7002", *nulls),
        '"C","-1",４,"a, b","",c\\': ("C", -1, None, "a, b", None, "c\\", *nulls),
        "D,2147483647,2147483648,1,2,3,4,5,6,7": (
            "D",
            2147483647,
            None,
            "1",
            "2",
            "3",
            "4",
            "5",
        ),
        "wide" + ",1" * 1_100_000: ("wide", 1, 1, "1", "1", "1", "1", "1"),
        '"q,"' + ',"2"' * 1_100_000: ("q,", 2, 2, "2", "2", "2", "2", "2"),
        '"' + 'a""' * 50_000 + '",5': ('a"' * 50_000, 5, *nulls),
        "\t": ("\t", *nulls),
        " \x01\x1f ": (" \x01\x1f ", *nulls),
        "# E;1;2": ("# E;1;2", *nulls),
        ",": nulls,
        HEADER: (
            "T_Link_ID",
            None,
            None,
            "Weather",
            "Dest",
            "CntOn",
            "CntOff",
            "CntEmp",
        ),
    }
    (tmp_path / "visits.csv").write_text(
        "\n".join(["", "  ", "any header", " ", *cases])
    )
    assert_same_rows(
        read_visits_csv(spark, str(tmp_path)), [row[:8] for row in cases.values()]
    )


def test_visit_files_are_restored_intact_and_read_in_splits(spark, tmp_path):
    contents = {
        "a b.csv": ["", " " * 200, "", HEADER, "A,1", HEADER, "\t", HEADER, "C,3"],
        "tab first.csv": ["\t", HEADER, "\t", "D"],
        "no header.csv": ["E"] * 100,
        "empty.csv": [HEADER],
    }
    lines = [
        (name, *line)
        for name, texts in contents.items()
        for line in enumerate(texts, 1)
    ]
    restore_visit_files(
        create_local_df(spark, lines[::-1], schemas.VISIT_LINES), str(tmp_path / "raw")
    )
    written = [path.read_text().splitlines() for path in tmp_path.rglob("part-*")]
    assert sorted(written) == sorted(contents.values())

    with setting(spark, "spark.sql.files.maxPartitionBytes", "64"):
        visits_df = read_visits_csv(spark, str(tmp_path / "raw"), with_file_name=True)
        assert visits_df.rdd.getNumPartitions() > 2 * len(contents)
        assert_same_rows(
            visits_df.select("file_name", "taxi_id"),
            [
                ("a b.csv", taxi_id)
                for taxi_id in ("A", "T_Link_ID", "\t", "T_Link_ID", "C")
            ]
            + [("tab first.csv", taxi_id) for taxi_id in ("T_Link_ID", "\t", "D")]
            + [("no header.csv", "E")] * 99,
        )


def test_batch_log_ignores_uncommitted_batches_and_preserves_committed_ones(
    spark, tmp_path
):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    assert log.read().isEmpty()
    log.append(0, spark.range(1))
    log.append(0, spark.range(50, 60))
    spark.range(70, 80).write.parquet(str(tmp_path / "batch=1"))
    assert_same_rows(log.read(), [(0, 0)])
    log.append(1, spark.range(5, 6))
    assert_same_rows(log.read(), [(0, 0), (5, 1)])


def test_upserts_keep_the_latest_row_per_key_across_merges(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(
        spark, str(tmp_path), schema, keep_latest_by("key"), merge_every=2
    )
    expected = {}
    for batch_id, keys in [(0, "ab"), (1, "b"), (4, "ac"), (5, ""), (6, "c")]:
        previous_rows = list(expected.items())
        expected.update(dict.fromkeys(keys, batch_id))
        table.upsert(
            batch_id, create_local_df(spark, [(key, batch_id) for key in keys], schema)
        )
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.read(before=batch_id), previous_rows)


def test_run_expires_only_its_own_superseded_batches_without_listing_files(
    spark, tmp_path, monkeypatch
):
    def run_upserts(batch_ids):
        table = UpsertTable(
            spark, str(tmp_path), "id bigint", keep_latest_by("id"), merge_every=2
        )
        for batch_id in batch_ids:
            table.upsert(batch_id, spark.range(batch_id, batch_id + 2))
        return table

    run_upserts([0])
    with monkeypatch.context() as patch:
        patch.delattr(files, "matching")
        table = run_upserts(range(1, 9))
        assert_same_rows(table.read(), [(n,) for n in range(10)])
        assert table.read(before=8).count() == 9
    assert {path.name for path in tmp_path.glob("batch=*")} == {
        "batch=0",
        "batch=7",
        "batch=8",
    }
    assert table.superseded() == [str(tmp_path / "batch=0")]


def test_last_batch_is_found_despite_truncated_begin_marker(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    for batch_id in (2, 5):
        log.append(batch_id, spark.range(1))
    (tmp_path / "._begun.json.crc").unlink()
    (tmp_path / "_begun.json").write_text('{"bat')
    assert [log.last(before) for before in (None, 5, 2)] == [5, 2, None]
    with pytest.raises(ValueError, match="cannot follow"):
        log.append(3, spark.range(1))


def test_spool_directory_is_removed_on_exit(spark):
    with files.spooled(spark.range(3)) as df:
        spool_file = df.inputFiles()[0]
        assert df.count() == 3
    assert not files.exists(spark, spool_file)
