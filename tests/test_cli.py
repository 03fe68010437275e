"""The command line runs the cleaning jobs and single reports."""

from __future__ import annotations

import os

from trialworks.__main__ import main
from trialworks.plans.jobs import read_clean_tables


def test_cli_report_and_clean(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["report", "study_count", "--tables", small_dir, "--out", out]) == 0
    assert spark.read.parquet(os.path.join(out, "study_count")).first().num_studies > 0
    assert main(["clean", "--tables", small_dir, "--out", out]) == 0
    tables = read_clean_tables(spark, out)
    assert list(tables) == ["clean_trials", "rejected_trials", "clean_penalties", "malformed_penalty_lines"]
    assert all(table.count() > 0 for table in tables.values())
