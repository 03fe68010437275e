"""The batch jobs write the same rows the queries return, and merges are order-free."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import line_table
from trialworks.plans import quality_reports
from trialworks.plans.jobs import (
    merge_current_trials,
    reconcile_trial_cleaning,
    run_penalty_cleaning,
    run_trial_cleaning,
    trial_stage_reconciliation,
)
from trialworks.plans.penalties import clean_penalties, malformed_penalty_lines
from trialworks.plans.registry_history import current_trials
from trialworks.plans.trials import clean_trials, rejected_trials
from trialworks.sources.published import publish_split, read_published
from trialworks.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cleaning_jobs_publish_tables_and_views(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    trials = run_trial_cleaning(spark, read_table(spark, small_dir, "trial_lines"), out)
    penalties = run_penalty_cleaning(spark, read_table(spark, small_dir, "penalty_lines"), out)
    assert _same(trials["clean_trials"], clean_trials(spark, small_dir))
    assert _same(trials["rejected_trials"], rejected_trials(spark, small_dir))
    assert _same(penalties["clean_penalties"], clean_penalties(spark, small_dir))
    n_clean = trials["clean_trials"].count()
    assert spark.sql("SELECT count(*) AS n FROM clean_trials").first().n == n_clean
    assert _same(penalties["malformed_penalty_lines"], malformed_penalty_lines(spark, small_dir))
    # A rerun replaces the tables instead of adding to them.
    again = run_trial_cleaning(spark, read_table(spark, small_dir, "trial_lines"), out)
    assert again["clean_trials"].count() == spark.table("clean_trials").count() == n_clean


def test_a_run_that_stops_half_way_changes_nothing(spark, tmp_path):
    rows = spark.range(100).select("id", F.when(F.col("id") < 90, "kept").otherwise("dropped").alias("split"))
    columns = {"kept": ["id"], "dropped": ["id"]}
    folder = str(tmp_path / "tables")
    publish_split(rows, "split", columns, folder)
    broken = rows.repartition(8, "id").withColumn(
        "id", F.when(F.col("id") == 42, F.raise_error(F.lit("stopped"))).otherwise(F.col("id"))
    )
    with pytest.raises(Exception, match="stopped"):
        publish_split(broken, "split", columns, folder)
    assert spark.table("kept").count() == 90
    tables = read_published(spark, folder)
    assert (tables["kept"].count(), tables["dropped"].count()) == (90, 10)
    # Repeated, the run takes effect; a table may be empty.
    tables = publish_split(rows.where("id < 20"), "split", columns, folder)
    assert (spark.table("kept").count(), tables["dropped"].count()) == (20, 0)
    assert publish_split(rows.limit(0), "split", columns, folder)["kept"].collect() == []


def test_current_trials_merge_is_order_free(spark, small_dir, tmp_path):
    clean = clean_trials(spark, small_dir)
    dates = sorted(r.d for r in clean.select(F.regexp_extract("source_file", "export_date=([0-9-]+)", 1).alias("d")).distinct().collect())
    early = clean.where(~F.col("source_file").contains(dates[-1]))
    late = clean.where(F.col("source_file").contains(dates[-1]))
    forward, backward = str(tmp_path / "fwd"), str(tmp_path / "bwd")
    merge_current_trials(spark, early, forward)
    a = merge_current_trials(spark, late, forward)
    merge_current_trials(spark, late, backward)
    b = merge_current_trials(spark, early, backward)
    expected = current_trials(spark, small_dir)
    assert _same(a, expected) and _same(b, expected)
    # Merging the same rows again changes nothing.
    assert _same(merge_current_trials(spark, late, forward), expected)


def test_every_loaded_line_is_counted_while_it_is_written(spark, tmp_path):
    # Made-up lines: one file of eight, loaded twice, with a repeated header and one kept row.
    kept = '"NCT00000001' + "\tx" * 11 + '\t2020-01\t2021-02",,,'
    lines = ["Id\tTitle", kept, "Id\tTitle", "", "NCT1\tx", "NCT00000002\tx",
             kept.replace("2020-01", "2020"), kept.replace("2021-02", "2021")]
    table = line_table(spark, {"a.tsv": lines, "b.tsv": ["Id"]}, reloads=("a.tsv",))
    stages = {r.stage: r.n for r in reconcile_trial_cleaning(spark, table, str(tmp_path / "a")).collect()}
    assert stages == {
        "loaded": 17, "distinct_lines": 9, "header": 3, "data": 6, "kept": 1,
        "bad_id": 2, "short_row": 1, "bad_start": 1, "bad_completion": 1,
    }
    assert (spark.table("clean_trials").count(), spark.table("rejected_trials").count()) == (1, 5)
    none = reconcile_trial_cleaning(spark, table.limit(0), str(tmp_path / "b"))
    assert [r.n for r in none.collect()] == [0] * 9


def test_counts_equal_those_of_a_separate_pass(spark, small_dir):
    assert _same(trial_stage_reconciliation(spark, small_dir), quality_reports.trial_stage_reconciliation(spark, small_dir))
