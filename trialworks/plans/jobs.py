"""Batch jobs that write the clean tables, their quarantines and the current registry.

The reports in this package read the raw line tables directly, which keeps each of them
self-contained. A production run instead cleans once and publishes the results: these
jobs write parquet tables under an output folder and register them as session views
(``clean_trials``, ``rejected_trials``, ``clean_penalties``, ``malformed_penalty_lines``)
for SQL reports.

Cleaning is one pass with one write, which splits kept from rejected lines; the tables of a run
become visible together, when it is complete. The current-registry merge writes a new version
folder per run and never modifies an older one; readers take the newest complete version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trialworks.plans import archives, penalties, trials
from trialworks.plans.registry_history import merge_current, with_export_date
from trialworks.schemas import PENALTY_COLUMNS, TRIAL_COLUMNS, TRIAL_REJECT_REASONS
from trialworks.session import scratch_path
from trialworks.sources.lines import data_lines, flagged_file_lines
from trialworks.sources.published import join_path, publish_split, published, read_published
from trialworks.sources.tables import PENALTY_LINES, TRIAL_LINES, read_table

_KEY = ["source_file", "line_no"]


def _publish_trials(classified: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    return publish_split(
        trials.outcome_rows(classified),
        "table_name",
        {"clean_trials": [*_KEY, *TRIAL_COLUMNS], "rejected_trials": [*_KEY, "value", "reason"]},
        join_path(out_dir, "trials"),
    )


def run_trial_cleaning(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Cleans registry lines once; writes and registers ``clean_trials`` and ``rejected_trials``."""
    return _publish_trials(trials.classify_lines(data_lines(lines)), out_dir)


def reconcile_trial_cleaning(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Runs the trial cleaning and returns ``(stage, n)``: what became of every loaded line.

    The lines are counted as they are written, so no second pass is needed. All counts are taken
    after the shuffle, in the tasks that write: each of these counts once, also if tasks or
    executors before them were lost and repeated.
    """
    sorted_lines, judged = Observation(), Observation()
    flagged = flagged_file_lines(lines, with_loads=True).observe(
        sorted_lines,
        F.sum("n_loads").alias("loaded"),
        F.count("*").alias("distinct_lines"),
        F.count_if("is_header").alias("header"),
    )
    classified = trials.classify_lines(flagged.where(~F.col("is_header"))).observe(
        judged,
        F.count("*").alias("data"),
        F.count_if(F.col("reason").isNull()).alias("kept"),
        *[F.count_if(F.col("reason") == reason).alias(reason) for reason in TRIAL_REJECT_REASONS],
    )
    _publish_trials(classified, out_dir)
    counts = sorted_lines.get | judged.get
    stages = ["loaded", "distinct_lines", "header", "data", "kept", *TRIAL_REJECT_REASONS]
    return spark.createDataFrame([(stage, counts.get(stage) or 0) for stage in stages], "stage string, n long")


def run_penalty_cleaning(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Cleans penalty lines once; writes and registers ``clean_penalties`` and the quarantine."""
    return publish_split(
        penalties.outcome_rows(penalties.parse_penalty_lines(lines)),
        "table_name",
        {"clean_penalties": [*_KEY, *PENALTY_COLUMNS], "malformed_penalty_lines": [*_KEY, "value", "n_fields"]},
        join_path(out_dir, "penalties"),
    )


def read_clean_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The clean tables and quarantines of the latest complete runs under ``out_dir``, by name."""
    return read_published(spark, join_path(out_dir, "trials")) | read_published(spark, join_path(out_dir, "penalties"))


def _clean_trials_job(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return run_trial_cleaning(spark, read_table(spark, tables_dir, TRIAL_LINES), scratch_path(spark, "cleaning"))


def _clean_penalties_job(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return run_penalty_cleaning(spark, read_table(spark, tables_dir, PENALTY_LINES), scratch_path(spark, "cleaning"))


def publish_clean_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans the registry export into a new published table and quarantine; returns the clean trials."""
    return _clean_trials_job(spark, tables_dir)["clean_trials"]


def publish_rejected_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same job as :func:`publish_clean_trials`; returns the quarantine."""
    return _clean_trials_job(spark, tables_dir)["rejected_trials"]


def trial_stage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trial cleaning of the registry export, with what became of every loaded line."""
    lines = read_table(spark, tables_dir, TRIAL_LINES)
    return reconcile_trial_cleaning(spark, lines, scratch_path(spark, "cleaning"))


def publish_clean_penalties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans the penalty register into a new published table and quarantine; returns the penalties."""
    return _clean_penalties_job(spark, tables_dir)["clean_penalties"]


def publish_malformed_penalty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same job as :func:`publish_clean_penalties`; returns the quarantine."""
    return _clean_penalties_job(spark, tables_dir)["malformed_penalty_lines"]


def publish_typed_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and registers the clean trials with arrays, a numeric enrollment and dates."""
    return published(trials.typed_trials(spark, tables_dir), "typed_trials")


def publish_archived_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and registers the clean trials of zipped deliveries."""
    return published(archives.clean_archived_trials(spark, tables_dir), "clean_archived_trials")


def _versions(spark: SparkSession, current_dir: str) -> list[int]:
    """Versions whose data is complete: each has a marker row written after its data."""
    try:
        markers = spark.read.parquet(join_path(current_dir, "committed"))
    except AnalysisException:
        return []
    return sorted(r.version for r in markers.select("version").distinct().collect())


def read_current_trials(spark: SparkSession, current_dir: str) -> DataFrame | None:
    """The newest complete version of the current-trials table, or None before the first run."""
    versions = _versions(spark, current_dir)
    if not versions:
        return None
    return spark.read.parquet(join_path(current_dir, "data", f"version={versions[-1]}"))


def merge_current_trials(spark: SparkSession, clean_trials: DataFrame, current_dir: str) -> DataFrame:
    """Merges clean trial rows into the current-trials table by id and writes a new version.

    New ids are inserted and older versions replaced by newer exports; a late load of an
    older export changes nothing. Merging the same rows again gives the same table. The
    version becomes visible only when its marker is written, after all of its data, so a
    run that stops half-way is simply repeated.
    """
    versions = _versions(spark, current_dir)
    current = read_current_trials(spark, current_dir)
    merged = merge_current(current, with_export_date(clean_trials))
    version = (versions[-1] + 1) if versions else 0
    target = join_path(current_dir, "data", f"version={version}")
    merged.write.mode("overwrite").parquet(target)
    marker = spark.range(1).select(F.lit(version).alias("done"))
    marker.write.mode("overwrite").parquet(join_path(current_dir, "committed", f"version={version}"))
    table = spark.read.parquet(target)
    table.createOrReplaceTempView("current_trials")
    return table


def publish_current_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the clean trials of all exports into a new current-trials table and registers it."""
    merged = merge_current_trials(spark, trials.clean_trials(spark, tables_dir), scratch_path(spark, "current-trials"))
    return merged.select(*TRIAL_COLUMNS, "export_date", "source_file", "line_no")
