"""Registry lines delivered inside zip archives, cleaned like the landed line tables.

Each ``studies.tsv`` member is one export file: its line 0 is the header and the trial
cleaning rules apply unchanged. Rows are keyed by ``(archive_id, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.operators.relational import covered_by_key, rows_not_in, union_all
from trialworks.plans.trials import classify_lines, clean_rows, clean_trials, rejected_rows
from trialworks.schemas import TRIAL_COLUMNS
from trialworks.sources.archives import flagged_archive_lines
from trialworks.sources.published import published
from trialworks.sources.tables import EXPORT_ARCHIVES, RESENT_ARCHIVES, read_table

STUDIES_MEMBER = "studies.tsv"
_KEY = ["archive_id", "line_no"]


def _classified_member_lines(lines: DataFrame, member: str, key: list[str]) -> DataFrame:
    return classify_lines(lines.where((F.col("member") == member) & ~F.col("is_header")), key=key)


def clean_archived_trials_from_lines(
    lines: DataFrame, member: str = STUDIES_MEMBER, key: list[str] | None = None
) -> DataFrame:
    """Clean trial rows from unpacked archive lines (see :func:`flagged_archive_lines`)."""
    key = key or _KEY
    return clean_rows(_classified_member_lines(lines, member, key), key=key)


def rejected_archived_trials_from_lines(lines: DataFrame, member: str = STUDIES_MEMBER) -> DataFrame:
    """Archive registry lines that the cleaning drops, with the first rule they fail."""
    return rejected_rows(_classified_member_lines(lines, member, _KEY), key=_KEY)


def clean_archived_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zip to clean trial rows: the trial cleaning over every readable studies.tsv member."""
    return clean_archived_trials_from_lines(flagged_archive_lines(read_table(spark, tables_dir, EXPORT_ARCHIVES)))


def archived_trials(archives: dict[str, DataFrame]) -> DataFrame:
    """Clean trial rows of several archive tables; ``archive_table`` names the one of each row."""
    lines = [flagged_archive_lines(df).withColumn("archive_table", F.lit(name)) for name, df in archives.items()]
    return clean_archived_trials_from_lines(union_all(*lines), key=["archive_table", *_KEY])


def all_archived_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trial rows of zipped deliveries and redeliveries."""
    return archived_trials({name: read_table(spark, tables_dir, name) for name in (EXPORT_ARCHIVES, RESENT_ARCHIVES)})


def archived_trials_to_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived trial rows that no registry export file held, written as a table for loading."""
    missing = rows_not_in(all_archived_trials(spark, tables_dir), clean_trials(spark, tables_dir), TRIAL_COLUMNS)
    return published(missing, "archived_trials_to_load")


def trial_overlap(archived: DataFrame, registry: DataFrame) -> DataFrame:
    """Per study id on both sides, its rows on each and whether the registry holds all archived ones."""
    return covered_by_key(archived, registry, "id", TRIAL_COLUMNS).select(
        "id",
        F.col("n_rows").alias("num_archived_rows"),
        F.col("n_other_rows").alias("num_registry_rows"),
        F.col("covered").alias("rows_agree"),
    )


def archive_trial_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study ids delivered in archives and in export files, and whether their rows agree."""
    return trial_overlap(all_archived_trials(spark, tables_dir), clean_trials(spark, tables_dir))


def archive_member_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable archive member: lines, header lines, and (for studies.tsv) kept and rejected rows.

    One pass over the unpacked lines: every line is classified, and only the rules of
    non-header studies.tsv lines are counted, so the archives are unzipped once.
    """
    flagged = flagged_archive_lines(read_table(spark, tables_dir, EXPORT_ARCHIVES))
    classified = classify_lines(flagged, key=["archive_id", "path", "member", "line_no", "is_header"])
    counted = (F.col("member") == STUDIES_MEMBER) & ~F.col("is_header")
    return classified.groupBy("archive_id", "path", "member").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_header")).alias("n_header"),
        F.count_if(counted & F.col("reason").isNull()).alias("n_kept"),
        F.count_if(counted & F.col("reason").isNotNull()).alias("n_rejected"),
    )
