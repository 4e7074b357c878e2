"""Tests for batch job outputs, logging, input validation and failure recovery."""

import logging
import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from hushroute import Mechanism, StopRule, Zones
from hushroute.bounded import create_local_df
from hushroute.cli import main
from hushroute.operators.timelines import measure_skew
from hushroute.plans import incremental, prepare, recover
from hushroute.plans.incremental import IncrementalRouteStore
from hushroute.plans.ingest import VisitStore
from hushroute.plans.resume import resume_recovery
from hushroute.plans.samples import store_taxi_samples
from hushroute.plans.study import Study
from hushroute.sources import schemas
from hushroute.sources.batch_tables import BatchLog
from hushroute.sources.stages import read_stage_settings, write_stage
from hushroute.sources.visit_files import HEADER
from tests.support import assert_same_rows, collect_rows, count_rows_scanned

ZONES = Zones()
A, B, C = ZONES.codes[:3]
PAIRS = [("10", "01"), ("10", "01"), ("11", "00"), ("01", "01")]


@pytest.fixture
def visits_path(tmp_path):
    lines = [
        f"T{n % 5},{n % 7 + 1},{n % 48},1,{ZONES.codes[n * n % 4]},1,1,1,"
        for n in range(200)
    ]
    (tmp_path / "visits.csv").write_text("\n".join([HEADER, *lines]))
    return str(tmp_path / "visits.csv")


def make_noise_table(spark, pairs):
    return create_local_df(
        spark, [("T", 1, 1, A, B, *pair) for pair in pairs], schemas.NOISE_STAGE
    )


def list_data_files(directory):
    return {path.name for path in directory.glob("part-*")}


def test_batch_jobs_run_from_cli_with_csv_stages(spark, tmp_path, visits_path):
    def run_job(job, *stages, options=()):
        path_args = [
            arg for stage in stages for arg in (f"--{stage}", str(tmp_path / stage))
        ]
        main([job, *path_args, "--format", "csv", *options])

    def read_output():
        (csv_path,) = (tmp_path / "output" / "3").glob("*.csv")
        rows = [line.split(",") for line in csv_path.read_text().splitlines()]
        return [
            (start, end, float(truth), float(estimate))
            for start, end, truth, estimate in rows
        ]

    source_args = ["--visits", visits_path, "--dest-size", "3"]
    noise_args = ["--epsilon", "2", "--p", "0.7"]
    run_job("true-routes", "origin", options=source_args)
    run_job("private-reports", "noise", options=[*source_args, *noise_args])
    run_job("likelihood-table", "noise", "likelihood", options=noise_args)
    step_args = ["--max-steps", "2"]
    run_job(
        "recover-from-likelihoods",
        "origin",
        "noise",
        "likelihood",
        "output",
        options=step_args,
    )
    from_likelihoods = read_output()
    run_job("recover", "origin", "noise", "output", options=[*noise_args, *step_args])
    assert_same_rows(read_output(), from_likelihoods)
    assert {row[0] for row in from_likelihoods} == {"100", "010"}
    assert sum(row[3] for row in from_likelihoods) == pytest.approx(1)


def test_ingest_release_and_recover_without_ground_truth(spark, tmp_path, visits_path):
    store, release, estimate = (
        str(tmp_path / name) for name in ("store", "release", "estimate")
    )
    options = ["--dest-size", "3", "--epsilon", "8", "--q-rule", "exact"]
    main(["ingest", "--visits", visits_path, "--store", store])
    main(["release", "--store", store, "--output", release, *options])
    path_args = [
        "--noise",
        release,
        "--state",
        str(tmp_path / "state"),
        "--output",
        estimate,
    ]
    main(["resume", *path_args, "--max-steps", "20", *options])
    weights = collect_rows(spark.read.parquet(estimate))
    assert sum(theta for start, end, theta in weights if C not in (start, end)) > 0.9


def test_likelihood_job_uses_most_common_width_and_counts_rejected_rows(
    spark, tmp_path
):
    invalid_pairs = [("101", "101"), ("10", None), ("12", "01"), ("", "")]
    write_stage(make_noise_table(spark, invalid_pairs + PAIRS), str(tmp_path / "noise"))
    likelihoods = prepare.store_likelihood_table(
        spark, str(tmp_path / "noise"), str(tmp_path / "table")
    )
    settings = read_stage_settings(spark, str(tmp_path / "table"))
    assert (likelihoods.count(), settings["width"], settings["rejected_rows"]) == (
        3 * 4,
        2,
        4,
    )


def test_noise_stage_requires_only_noise_columns_and_may_be_empty(spark, tmp_path):
    schema = "T_Link_ID string, noise_start string, noise_end string"
    for name, pairs, expected_count in [("foreign", PAIRS, 3 * 4), ("empty", [], 0)]:
        noise = str(tmp_path / name)
        create_local_df(spark, [("T", *pair) for pair in pairs], schema).write.parquet(
            noise
        )
        assert (
            prepare.store_likelihood_table(spark, noise, f"{noise}-table").count()
            == expected_count
        )


def test_samples_contain_exactly_the_visits_of_sampled_taxis(spark, tmp_path):
    visits = spark.range(600).selectExpr(
        "nullif(CAST(id % 200 AS string), '0') AS taxi_id"
    )
    taxis = store_taxi_samples(
        visits, str(tmp_path), {"few": 0.1, "all": 1.0}
    ).collect()
    assert (
        0
        < sum(taxi.in_few for taxi in taxis)
        < sum(taxi.in_all for taxi in taxis)
        == 199
    )
    for name in ("few", "all"):
        visit_counts = (
            spark.read.parquet(str(tmp_path / name)).groupBy("taxi_id").count()
        )
        assert_same_rows(
            visit_counts, [(taxi.taxi_id, 3) for taxi in taxis if taxi[f"in_{name}"]]
        )


def test_recovery_logs_iterations_and_rejects_invalid_stages(spark, tmp_path, caplog):
    def make_stage(name, df, **settings):
        write_stage(df, str(tmp_path / name), settings=settings)
        return str(tmp_path / name)

    origin = make_stage(
        "origin", create_local_df(spark, [("10", "01", 1.0)], schemas.ORIGIN_STAGE)
    )
    noise = make_stage("noise", make_noise_table(spark, PAIRS), **Mechanism().rates)
    empty_stage = make_stage("empty", make_noise_table(spark, []))
    wider_stage = make_stage(
        "wider",
        create_local_df(spark, [("100",) * 4 + (1.0,)], schemas.LIKELIHOOD_STAGE),
    )
    output = str(tmp_path / "result")

    with caplog.at_level(logging.INFO, "hushroute"):
        recovered = recover.recover_routes(spark, origin, noise, output)
    assert_same_rows(recovered, [("10", "01", 1.0, 1.0)])
    assert "width 2, threshold 0.001, at most 100 steps, 4 reports" in caplog.text
    assert "step 1: largest change 0.75" in caplog.text
    assert "converged after 2 steps" in caplog.text

    with pytest.raises(FileNotFoundError):
        recover.recover_routes(spark, str(tmp_path / "absent"), noise, output)
    for message, *args in [
        ("is empty", empty_stage, noise, output),
        ("no usable reports", origin, empty_stage, output),
        ("width 2", wider_stage, noise, output),
        ("was noised with q=", origin, noise, output, Mechanism(epsilon=2.0)),
        (
            "nothing can be recovered",
            origin,
            noise,
            output,
            Mechanism(math.log(2), 0.5),
        ),
    ]:
        with pytest.raises(ValueError, match=message):
            recover.recover_routes(spark, *args)
    for message, likelihoods in [("is empty", empty_stage), ("width 2", wider_stage)]:
        with pytest.raises(ValueError, match=message):
            recover.recover_routes_from_likelihoods(
                spark, origin, noise, likelihoods, output
            )


def test_recovery_rejects_stale_likelihoods(spark, tmp_path, visits_path):
    origin, noise, likelihoods, output = (
        str(tmp_path / name) for name in ("o", "n", "l", "r")
    )
    prepare.store_true_routes(spark, visits_path, origin, ZONES, 8)
    prepare.store_private_reports(spark, visits_path, noise, ZONES, 8)
    prepare.store_likelihood_table(spark, noise, likelihoods)
    for message, mechanism in [
        ("lacks", Mechanism()),
        ("its q", Mechanism(epsilon=2.0)),
    ]:
        prepare.store_private_reports(spark, visits_path, noise, ZONES, 8, mechanism)
        with pytest.raises(ValueError, match=f"is stale.*{message}"):
            recover.recover_routes_from_likelihoods(
                spark, origin, noise, likelihoods, output
            )


def test_restarted_study_reuses_noise_and_reruns_incomplete_stage(
    spark, tmp_path, visits_path
):
    study_dir = tmp_path / "study"
    study = Study(
        visits_path, str(study_dir), ZONES, zone_count=2, stop=StopRule.exactly(3)
    )
    study.run(spark)
    files_by_stage = {
        stage: list_data_files(study_dir / stage) for stage in ("origin", "noise")
    }
    assert not (study_dir / "likelihood").exists()
    # Simulate a partial file left by an interrupted write.
    (study_dir / "likelihood").mkdir()
    (study_dir / "likelihood" / "part-torn.parquet").write_text("not Parquet")

    study = replace(study, with_likelihoods=True)
    assert sum(row.noise_prob for row in study.run(spark).collect()) == pytest.approx(1)
    assert {
        stage: list_data_files(study_dir / stage) for stage in files_by_stage
    } == files_by_stage
    assert spark.read.parquet(study.path("likelihood")).count() == 16 * 4
    with pytest.raises(ValueError, match="other parameters"):
        replace(study, mechanism=Mechanism(epsilon=2.0)).run(spark)


def test_fit_resumes_from_last_complete_checkpoint(spark, tmp_path, caplog):
    def run_fit(state_dir, target_step, pairs=PAIRS, mechanism=Mechanism()):
        paths = (str(tmp_path / state_dir), str(tmp_path / "estimate"))
        reports = make_noise_table(spark, pairs)
        return collect_rows(
            resume_recovery(reports, *paths, ZONES.first(2), mechanism, target_step)
        )

    uninterrupted = run_fit("straight", 9)
    run_fit("stopped", 4)
    # Simulate a checkpoint file truncated by an interrupted write.
    (tmp_path / "stopped" / "step-000000008.json").write_text('{"step": 8, "the')
    with caplog.at_level(logging.INFO, "hushroute"):
        assert_same_rows(run_fit("stopped", 9), uninterrupted)
    assert "continuing after step 4" in caplog.text
    assert_same_rows(run_fit("stopped", 9), uninterrupted)

    with pytest.raises(ValueError, match="other parameters"):
        run_fit("stopped", 12, mechanism=Mechanism(p=0.6))
    with pytest.raises(ValueError, match="other parameters"):
        run_fit("stopped", 12, pairs=[*PAIRS[1:], ("00", "00")])
    with pytest.raises(ValueError, match="already at step 9"):
        run_fit("stopped", 5)


def test_reloading_file_replaces_all_its_rows(spark, tmp_path, monkeypatch):
    store = VisitStore(spark, str(tmp_path / "store"))

    def load_files(directory, lines_by_file):
        (tmp_path / directory).mkdir()
        for name, lines in lines_by_file.items():
            (tmp_path / directory / name).write_text("\n".join([HEADER, *lines]))
        store.load(str(tmp_path / directory), ZONES)

    special_name = "a +%41.csv"
    valid_line = f"T,1,1,1,{A}"
    load_files(
        "first",
        {
            special_name: [valid_line, f"T,9,1,1,{A}"],
            "b.csv": [valid_line, ",1"],
            "c.csv": [valid_line],
        },
    )
    load_files("corrected", {special_name: [f"T,2,1,1,{B}"], "c.csv": []})

    original_append = BatchLog.append

    def fail_on_row_count_write(log, batch_id, df):
        if "row_count" in df.columns:
            raise OSError("lost the file system")
        original_append(log, batch_id, df)

    monkeypatch.setattr(BatchLog, "append", fail_on_row_count_write)
    with pytest.raises(OSError):
        load_files("cut short", {"b.csv": [f"T,3,3,1,{C}"]})

    visits = store.visits().select("file_name", "day_no", "dest")
    assert_same_rows(visits, [(special_name, 2, B), ("b.csv", 1, A)])
    rejected = store.quarantined().select("file_name", "day_no", "status")
    assert_same_rows(rejected, [("b.csv", 1, "no_taxi")])
    assert_same_rows(
        store.accounts(),
        [
            (special_name, "accepted", 1),
            ("b.csv", "accepted", 1),
            ("b.csv", "no_taxi", 1),
        ],
    )
    assert (tmp_path / "store/rows/batch=1/table=accepted/day_no=2").is_dir()


def test_late_visit_splits_trip_and_batches_are_idempotent(spark, tmp_path):
    rows = [("T", 1, 5, A, 1), ("T", 3, 5, C, 1), ("T", 2, 5, B, 3), ("U", 1, 1, A, 4)]
    visits = create_local_df(
        spark,
        rows,
        "taxi_id string, day_no int, time_slot int, dest string, batch_no int",
    )
    IncrementalRouteStore(spark, str(tmp_path), ZONES).catch_up(visits, at_most=1)
    store = IncrementalRouteStore(spark, str(tmp_path), ZONES)
    assert_same_rows(store.current(), [(A, C, 1, 1.0)])

    store.catch_up(visits)
    store.apply(3, visits.where("batch_no = 3"))
    assert_same_rows(
        store.history(),
        [
            (1, A, C, 1, 1),
            *[(3, A, C, 0, -1), (3, A, B, 1, 1), (3, B, C, 1, 1)],
            *[(4, A, B, 1, 0), (4, B, C, 1, 0)],
        ],
    )
    with pytest.raises(ValueError, match="cannot follow"):
        store.apply(2, visits)
    with pytest.raises(ValueError, match="other parameters"):
        IncrementalRouteStore(spark, str(tmp_path), ZONES.first(3))


def test_small_batch_avoids_full_state_scan(spark, tmp_path):
    def make_visits(num_rows, day_expr, zone):
        columns = (
            "string(id * 7 % 100000) AS taxi_id",
            f"int({day_expr}) AS day_no",
            "5 AS time_slot",
        )
        return spark.range(num_rows).selectExpr(*columns, f"'{zone}' AS dest")

    store = IncrementalRouteStore(spark, str(tmp_path), ZONES)
    store.apply(1, make_visits(400_000, "2 * (id DIV 100000)", A))
    assert (
        0
        < count_rows_scanned(spark, lambda: store.apply(2, make_visits(2, "3", B)))
        < 20_000
    )
    counts = store.current().drop("prob")
    assert_same_rows(counts, [(A, A, 299_998), (A, B, 2), (B, A, 2)])


def test_large_batch_processes_stored_days_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    def make_visits(num_days, slot, zone):
        columns = (
            f"string(id % {num_taxis}) AS taxi_id",
            f"int(id DIV {num_taxis}) AS day_no",
        )
        df = spark.range(num_days * num_taxis)
        return df.selectExpr(*columns, f"{slot} AS time_slot", f"'{zone}' AS dest")

    def spy_changed_moves(timelines, width):
        partition_sizes = timelines.rows.groupBy(spark_partition_id()).count()
        max_partition_sizes.append(
            max(size for _, size in collect_rows(partition_sizes))
        )
        return changed_moves(timelines, width)

    num_taxis = 200 * spark.sparkContext.defaultParallelism
    changed_moves = incremental._changed_moves
    max_partition_sizes = []
    monkeypatch.setattr(incremental, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(incremental, "_TASK_DAYS", 200, raising=False)
    monkeypatch.setattr(incremental, "_changed_moves", spy_changed_moves)
    store = IncrementalRouteStore(spark, str(tmp_path), ZONES)
    store.apply(1, make_visits(4, 5, A))
    store.apply(2, make_visits(1, 6, B))
    assert [size < 400 for size in max_partition_sizes] == [True, True]
    counts = store.current().drop("prob")
    assert_same_rows(
        counts, [(A, A, 2 * num_taxis), (A, B, num_taxis), (B, A, num_taxis)]
    )


def test_skewed_taxi_is_still_detected_in_later_batches(spark, tmp_path, monkeypatch):
    def make_visits(start, end, step, zone):
        columns = (
            "'busy' AS taxi_id",
            "int(id) AS day_no",
            "5 AS time_slot",
            f"'{zone}' AS dest",
        )
        return spark.range(start, end, step).selectExpr(*columns)

    def measure_skew_with_low_thresholds(*args):
        skew_results.append(measure_skew(*args, busy_rows=256, section_rows=256))
        return skew_results[-1]

    skew_results = []
    monkeypatch.setattr(incremental, "measure_skew", measure_skew_with_low_thresholds)
    IncrementalRouteStore(spark, str(tmp_path), ZONES).apply(
        1, make_visits(0, 4000, 2, A)
    )
    store = IncrementalRouteStore(spark, str(tmp_path), ZONES)
    store.apply(2, make_visits(1, 3900, 100, B))
    assert [skew.cuts is not None for skew in skew_results] == [True, True]
    assert_same_rows(
        store.current().drop("prob"), [(A, A, 1960), (A, B, 39), (B, A, 39)]
    )


def test_incomplete_batch_cannot_be_skipped(spark, tmp_path):
    schema = "taxi_id string, day_no int, time_slot int, dest string"
    visits = create_local_df(
        spark, [("T", 1, 5, A), ("T", 1, 5, A), ("T", 3, 5, C)], schema
    )
    store = IncrementalRouteStore(spark, str(tmp_path), ZONES)
    store.apply(1, visits)
    # Simulate a crash just before the route table is committed.
    (tmp_path / "routes" / "batch=1" / "_finished.json").unlink()

    with pytest.raises(ValueError, match="delivery 1 was cut short"):
        store.apply(2, visits)
    store.apply(1, visits)
    assert_same_rows(store.current(), [(A, A, 1, 0.5), (A, C, 1, 0.5)])
