"""The streaming cleaning jobs give the batch results, with repeats, late files and a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import line_table
from tests.test_trials import CASES, HEADER, PENALTY_CASES, PENALTY_HEADER, case_line
from trialworks.plans.penalties import clean_penalties_from_lines, malformed_penalty_lines_from_lines
from trialworks.plans.trial_reports import completions_per_month_of, condition_frequency_of
from trialworks.plans.trials import clean_trials_from_lines, rejected_trials_from_lines
from trialworks.schemas import LINE_TABLE_SCHEMA
from trialworks.streaming import line_streams as S


def _land(table, landing, files):
    for f in files:
        table.where(F.col("source_file") == f).coalesce(1).write.mode("append").parquet(landing)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trial_stream_equals_batch_after_restart(spark, tmp_path):
    f1 = "registry/export_date=2024-01-05/studies_00000.tsv"
    f2 = "registry/export_date=2024-02-05/studies_00000.tsv"
    lines1 = [HEADER] + [case_line(c) for c in CASES] + [HEADER, case_line(CASES[0]) + "\r"]
    lines2 = [HEADER + "\r"] + [case_line(c) + "\r" for c in CASES[:4]]
    table = line_table(spark, {f1: lines1, f2: lines2}, reloads=(f1,))
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    reports = ("completions_per_month", "condition_counts")
    # First run: the first file once; second run after a restart: the second file and a reload of the first.
    for files in ([f1], [f2]):
        _land(table.where(F.col("loaded_at") < F.lit("2024-01-20").cast("timestamp")), landing, files)
        if files == [f2]:
            _land(table.where(F.col("loaded_at") >= F.lit("2024-01-20").cast("timestamp")), landing, [f1])
        src = spark.readStream.schema(LINE_TABLE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        S.start_trial_cleaning_stream(src, out, ckpt, reports=reports, available_now=True).awaitTermination()
    clean = clean_trials_from_lines(table)
    assert _same(S.streamed_clean_trials(spark, out), clean)
    assert _same(S.streamed_rejected_trials(spark, out), rejected_trials_from_lines(table))
    assert [tuple(r) for r in S.streamed_completions_per_month(spark, out).collect()] == [
        tuple(r) for r in completions_per_month_of(clean).collect()
    ]
    assert _same(S.streamed_condition_counts(spark, out), condition_frequency_of(clean))


def test_data_waiting_for_its_header_is_kept(spark, tmp_path):
    f = "registry/export_date=2024-03-05/studies_00000.tsv"
    table = line_table(spark, {f: [HEADER] + [case_line(c) for c in CASES[:3]]})
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # The data lines land before the header line.
    table.where(F.col("line_no") > 0).coalesce(1).write.parquet(landing)
    src = spark.readStream.schema(LINE_TABLE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    S.start_trial_cleaning_stream(src, out, ckpt, available_now=True).awaitTermination()
    assert S.streamed_clean_trials(spark, out).count() == 0
    table.where(F.col("line_no") == 0).coalesce(1).write.mode("append").parquet(landing)
    src = spark.readStream.schema(LINE_TABLE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    S.start_trial_cleaning_stream(src, out, ckpt, available_now=True).awaitTermination()
    assert _same(S.streamed_clean_trials(spark, out), clean_trials_from_lines(table))


def test_penalty_stream_equals_batch(spark, tmp_path):
    f = "penalties/batch_00000.csv"
    lines = [PENALTY_HEADER] + [c + "," * 23 for c in PENALTY_CASES] + ["short,line", ""]
    table = line_table(spark, {f: lines}, reloads=(f,))
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    table.where(F.col("line_no") < 3).coalesce(1).write.parquet(landing)
    table.where(F.col("line_no") >= 3).coalesce(1).write.mode("append").parquet(landing)
    src = spark.readStream.schema(LINE_TABLE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    S.start_penalty_cleaning_stream(src, out, ckpt, available_now=True).awaitTermination()
    assert _same(S.streamed_clean_penalties(spark, out), clean_penalties_from_lines(table))
    assert _same(S.streamed_malformed_penalty_lines(spark, out), malformed_penalty_lines_from_lines(table))


def test_stop_inside_a_batch_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    from trialworks.streaming import batch_tables

    f1 = "registry/export_date=2024-04-05/studies_00000.tsv"
    f2 = "registry/export_date=2024-05-05/studies_00000.tsv"
    table = line_table(spark, {f1: [HEADER] + [case_line(c) for c in CASES], f2: [HEADER] + [case_line(c) for c in CASES[:5]]})
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(table, landing, [f1, f2])

    real_mark = batch_tables.BatchTables.mark_done
    failed = []

    def fail_once(self, batch_id):
        # Made-up failure for the test: the job dies after writing batch 1's rows.
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped inside batch 1")
        real_mark(self, batch_id)

    monkeypatch.setattr(batch_tables.BatchTables, "mark_done", fail_once)
    src = spark.readStream.schema(LINE_TABLE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    query = S.start_trial_cleaning_stream(src, out, ckpt, available_now=True)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert failed == [1]
    # Only the completed batch is visible after the failure.
    assert S.streamed_clean_trials(spark, out).count() == 6
    src = spark.readStream.schema(LINE_TABLE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    S.start_trial_cleaning_stream(src, out, ckpt, available_now=True).awaitTermination()
    assert _same(S.streamed_clean_trials(spark, out), clean_trials_from_lines(table))


def test_bounded_state_with_a_redelivery_horizon(spark, tmp_path):
    f = "registry/export_date=2024-06-05/studies_00000.tsv"
    table = line_table(spark, {f: [HEADER] + [case_line(c) for c in CASES]}, reloads=(f,))
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # First load, then the reload 30 days later: within a 60-day horizon it is dropped.
    table.where(F.col("loaded_at") < F.lit("2024-01-20").cast("timestamp")).coalesce(1).write.parquet(landing)
    table.where(F.col("loaded_at") >= F.lit("2024-01-20").cast("timestamp")).coalesce(1).write.mode("append").parquet(landing)
    src = spark.readStream.schema(LINE_TABLE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    S.start_trial_cleaning_stream(src, out, ckpt, available_now=True, redelivery_horizon="60 days").awaitTermination()
    assert _same(S.streamed_clean_trials(spark, out), clean_trials_from_lines(table))
