"""Laws the cleaning must keep: no line lost or counted twice, idempotent fixes,
and results that do not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trialworks.functions.dates import compact_date_to_iso, month_to_first_day
from trialworks.functions.text import blank_to_null, fill_blank, strip_chars
from trialworks.plans.file_audit import export_file_summary
from trialworks.plans.penalties import clean_penalties_from_lines, malformed_penalty_lines_from_lines
from trialworks.plans.quality_reports import penalty_stage_reconciliation, trial_stage_reconciliation
from trialworks.plans.trials import clean_trials, clean_trials_from_lines, rejected_trials, rejected_trials_from_lines
from trialworks.sources.tables import read_table


def test_trial_lines_are_conserved(spark, medium_dir):
    stages = {r.stage: r.n for r in trial_stage_reconciliation(spark, medium_dir).collect()}
    assert len(stages) == 9
    assert stages["distinct_lines"] == stages["header"] + stages["data"]
    rejects = stages["bad_id"] + stages["short_row"] + stages["bad_start"] + stages["bad_completion"]
    assert stages["data"] == stages["kept"] + rejects
    assert stages["loaded"] >= stages["distinct_lines"]
    clean = clean_trials(spark, medium_dir).select("source_file", "line_no")
    rejected = rejected_trials(spark, medium_dir).select("source_file", "line_no")
    assert clean.count() == stages["kept"] and rejected.count() == rejects
    assert clean.join(rejected, ["source_file", "line_no"]).count() == 0
    assert clean.distinct().count() == clean.count()


def test_penalty_lines_are_conserved(spark, medium_dir):
    stages = {r.stage: r.n for r in penalty_stage_reconciliation(spark, medium_dir).collect()}
    assert stages["distinct_lines"] == stages["header"] + stages["parsed"] + stages["malformed"]
    lines = read_table(spark, medium_dir, "penalty_lines")
    assert clean_penalties_from_lines(lines).count() == stages["parsed"]
    assert malformed_penalty_lines_from_lines(lines).count() == stages["malformed"]


def test_file_summary_adds_up(spark, medium_dir):
    for r in export_file_summary(spark, medium_dir).collect():
        assert r.n_lines == r.n_header + r.n_kept + r.n_rejected
        assert r.n_loads >= 1


def test_cleaning_ignores_input_partitioning(spark, small_dir):
    lines = read_table(spark, small_dir, "trial_lines")
    shuffled = lines.repartition(13, "line_id").sortWithinPartitions(F.rand(3))
    for build in (clean_trials_from_lines, rejected_trials_from_lines):
        a, b = build(lines), build(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet='20-13",a ', max_size=11)), min_size=1, max_size=8))
def test_fixes_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for fix in (blank_to_null, fill_blank, month_to_first_day, compact_date_to_iso, strip_chars):
        once = df.select(fix(F.col("v")).alias("v"))
        twice = once.select(fix(F.col("v")).alias("v"))
        # compact_date_to_iso grows an 8-character value to 10, which it then leaves alone.
        assert [r.v for r in twice.collect()] == [r.v for r in once.collect()]


def test_stretches_of_a_file_give_the_same_lines(spark, small_dir, monkeypatch):
    import trialworks.sources.lines as lines_module

    lines = read_table(spark, small_dir, "trial_lines")
    expected = lines_module.with_header_flag(lines_module.distinct_file_lines(lines))
    assert expected.where("is_header").count() > 0
    for length in (7, 1 << 16):
        monkeypatch.setattr(lines_module, "PART_LINES", length)
        found = lines_module.flagged_file_lines(lines)
        assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
