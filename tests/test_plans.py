"""Plan shape: work stays in the JVM, scans read only what they need, no single-task windows."""

from __future__ import annotations

import re

from trialworks.plans.file_audit import late_loaded_files, numbered_trial_lines
from trialworks.plans.penalties import clean_penalties
from trialworks.plans.trial_reports import completions_per_month, top_non_pharma_sponsors
from trialworks.plans.trials import clean_trials


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, small_dir):
    for df in (clean_trials(spark, small_dir), clean_penalties(spark, small_dir)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_cleaning_never_shuffles_on_line_text(spark, small_dir):
    # Lines are shuffled and sorted once, by stretches of a file; repeated loads and headers
    # are both recognised there.
    for df in (clean_trials(spark, small_dir), clean_penalties(spark, small_dir)):
        plan = _plan(df)
        assert not re.search(r"hashpartitioning\([^)]*value", plan)
        assert len(re.findall(r"hashpartitioning\(source_file#\d+, __part", plan)) == 1
        assert len(re.findall(r"Sort \[source_file#\d+ ASC NULLS FIRST, __part", plan)) == 1


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    plan = _plan(late_loaded_files(spark, small_dir))
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,0)]" in plan
    assert "value" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = _plan(completions_per_month(spark, small_dir))
    assert "file_modified" not in plan


def test_no_single_partition_window_over_lines(spark, small_dir):
    plan = _plan(numbered_trial_lines(spark, small_dir))
    # Row numbers are taken per (file, bucket); only the per-bucket counts, one row per
    # bucket, are summed in a single partition.
    assert re.search(r"row_number\(\) windowspecdefinition\(source_file#\d+, __bucket#\d+L?, line_no", plan)
    assert re.search(r"sum\(__n#\d+L?\) windowspecdefinition\(source_file#\d+ ASC NULLS FIRST, __bucket#\d+L? ASC", plan)


def test_top_k_has_no_full_sort(spark, small_dir):
    plan = _plan(top_non_pharma_sponsors(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_hot_keys_are_pre_aggregated_before_shuffles(spark, small_dir):
    plan = _plan(top_non_pharma_sponsors(spark, small_dir))
    # The per-sponsor count is partial before its exchange, so a sponsor holding a large
    # share of the rows sends one row per task.
    assert re.search(r"HashAggregate\(keys=\[sponsor#\d+\], functions=\[partial_count\(1\)\]", plan)
