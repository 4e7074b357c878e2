"""Tests for running the built-in jobs from the command line."""

import pytest

from hushroute.llm.__main__ import main
from tests.support import DataFolder


def test_writes_job_output(spark, tmp_path):
    corpus = DataFolder.given("sf0.001")
    output = str(tmp_path / "verdicts")
    main(["quality_rules", "--data", corpus.path, "--output", output])
    assert [(spark.read.parquet(output).count(),)] == corpus.rows(
        "SELECT count(*) FROM documents"
    )


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out
