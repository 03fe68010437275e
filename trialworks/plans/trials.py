"""Cleaning the clinical-trial registry export.

A registry data line is ``"`` + 14 tab-separated fields + ``",,,``: tabs separate, while
quotes and commas carry no meaning and are deleted. The cleaning is one projection and
one filter over the distinct data lines, so after the de-duplication and header
recognition (see :mod:`trialworks.sources.lines`) it adds no shuffle.

Rules, in order, for a data line:

* ``bad_id``: the first field is NULL (blank) or does not have exactly 11 characters;
* ``short_row``: fewer than 14 fields;
* ``bad_start`` / ``bad_completion``: field 13 / 14 is neither NULL nor of length 7 or 10.

Kept lines become clean rows; month-only dates ``yyyy-MM`` are padded to ``yyyy-MM-01``.
Fields past the 14th are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.dates import month_to_first_day, strict_iso_date
from trialworks.functions.numbers import safe_double
from trialworks.functions.text import (
    blank_to_null,
    evaluate_once,
    field_at,
    name_fields,
    split_fields,
    split_list,
    strip_chars,
)
from trialworks.schemas import TRIAL_COLUMNS, TRIAL_ID_LENGTH, TRIAL_WIDTH
from trialworks.sources.lines import data_lines
from trialworks.sources.tables import TRIAL_LINES, read_table

_KEY = ["source_file", "line_no"]


def trial_fields(value: Column | str) -> Column:
    """The fields of a registry line: commas and double quotes deleted, split at every tab."""
    return split_fields(strip_chars(value), "\t")


def _date_length_ok(c: Column) -> Column:
    return c.isNull() | F.length(c).isin(7, 10)


def reject_reason(fields: Column | str) -> Column:
    """The first rule a registry line fails, or NULL when the line is kept."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    first = blank_to_null(field_at(fields, 0))
    start = blank_to_null(field_at(fields, 12))
    completion = blank_to_null(field_at(fields, 13))
    return (
        F.when(first.isNull() | (F.length(first) != TRIAL_ID_LENGTH), F.lit("bad_id"))
        .when(F.size(fields) < TRIAL_WIDTH, F.lit("short_row"))
        .when(~_date_length_ok(start), F.lit("bad_start"))
        .when(~_date_length_ok(completion), F.lit("bad_completion"))
    )


def classify_lines(lines: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Adds ``fields`` and ``reason`` to ``(key..., value)`` registry data lines."""
    key = key or _KEY
    split = evaluate_once(lines.select(*key, "value"), trial_fields("value"), "fields")
    return split.withColumn("reason", reject_reason("fields"))


def _cleaned(name: str) -> Column:
    c = blank_to_null(name)
    return month_to_first_day(c) if name in ("start", "completion") else c


def clean_rows(classified: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The clean rows of classified lines: 14 named string columns, dates padded."""
    key = key or _KEY
    named = classified.where(F.col("reason").isNull()).select(*key, *name_fields("fields", TRIAL_COLUMNS))
    return named.select(*key, *[_cleaned(name).alias(name) for name in TRIAL_COLUMNS])


def rejected_rows(classified: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The rejected lines with their first failing rule."""
    key = key or _KEY
    return classified.where(F.col("reason").isNotNull()).select(*key, "value", "reason")


def outcome_rows(classified: DataFrame) -> DataFrame:
    """Every classified line once, with ``table_name``: where it belongs.

    Rows of ``clean_trials`` have the named columns, those of ``rejected_trials`` have ``value``
    and ``reason``; the others are NULL.
    """
    kept = F.col("reason").isNull()
    named = classified.select(*_KEY, "value", "reason", *name_fields("fields", TRIAL_COLUMNS))
    return named.select(
        *_KEY,
        F.when(~kept, F.col("value")).alias("value"),
        "reason",
        *[F.when(kept, _cleaned(name)).alias(name) for name in TRIAL_COLUMNS],
        F.when(kept, F.lit("clean_trials")).otherwise(F.lit("rejected_trials")).alias("table_name"),
    )


def clean_trials_from_lines(lines: DataFrame) -> DataFrame:
    """Clean trial rows from a raw registry line table (repeated loads and headers handled)."""
    return clean_rows(classify_lines(data_lines(lines)))


def rejected_trials_from_lines(lines: DataFrame) -> DataFrame:
    """Registry data lines that the cleaning drops, with the first rule they fail."""
    return rejected_rows(classify_lines(data_lines(lines)))


def typed_trials_from_clean(clean: DataFrame) -> DataFrame:
    """Clean trials with typed columns: lists as arrays, enrollment as double, dates as dates."""
    typed = {
        "conditions": split_list("conditions"),
        "collaborators": split_list("collaborators"),
        "enrollment": safe_double("enrollment"),
        "start": strict_iso_date("start"),
        "completion": strict_iso_date("completion"),
    }
    return clean.select(
        *[c for c in clean.columns if c not in TRIAL_COLUMNS],
        *[typed[c].alias(c) if c in typed else F.col(c) for c in TRIAL_COLUMNS],
    )


def clean_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean, string-typed trial row per valid registry data line."""
    return clean_trials_from_lines(read_table(spark, tables_dir, TRIAL_LINES))


def rejected_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry data line that clean_trials drops, with the first rule it fails."""
    return rejected_trials_from_lines(read_table(spark, tables_dir, TRIAL_LINES))


def typed_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trials with arrays, a numeric enrollment and calendar dates."""
    return typed_trials_from_clean(clean_trials(spark, tables_dir))


# DuckDB SQL over the raw table ``trial_lines`` that states what the cleaning returns.
# TRIAL_CTES is the shared chain of common table expressions (without WITH), ending in
# ``classified`` (every data line with its reject reason) and ``clean_trials``.
TRIAL_CTES = r"""
file_lines AS (
  SELECT source_file, line_no,
         CASE WHEN suffix(v, chr(13)) THEN left(v, length(v) - 1) ELSE v END AS value
  FROM (SELECT source_file, line_no, arg_max(value, (loaded_at, line_id)) AS v
        FROM trial_lines GROUP BY source_file, line_no)
),
headers AS (SELECT source_file, value AS header FROM file_lines WHERE line_no = 0),
flagged_lines AS (
  SELECT l.*, EXISTS (SELECT 1 FROM headers h
                      WHERE h.source_file = l.source_file AND h.header = l.value) AS is_header
  FROM file_lines l
),
data_lines AS (SELECT source_file, line_no, value FROM flagged_lines WHERE NOT is_header),
split_lines AS (
  SELECT source_file, line_no, value,
         string_split(replace(replace(value, ',', ''), '"', ''), chr(9)) AS f
  FROM data_lines
),
classified AS (
  SELECT *,
    CASE WHEN nullif(f[1], '') IS NULL OR length(f[1]) <> 11 THEN 'bad_id'
         WHEN len(f) < 14 THEN 'short_row'
         WHEN nullif(f[13], '') IS NOT NULL AND length(f[13]) NOT IN (7, 10) THEN 'bad_start'
         WHEN nullif(f[14], '') IS NOT NULL AND length(f[14]) NOT IN (7, 10) THEN 'bad_completion'
    END AS reason
  FROM split_lines
),
clean_trials AS (
  SELECT source_file, line_no,
    nullif(f[1], '') AS id, nullif(f[2], '') AS study_title, nullif(f[3], '') AS acronym,
    nullif(f[4], '') AS status, nullif(f[5], '') AS conditions, nullif(f[6], '') AS interventions,
    nullif(f[7], '') AS sponsor, nullif(f[8], '') AS collaborators, nullif(f[9], '') AS enrollment,
    nullif(f[10], '') AS funder_type, nullif(f[11], '') AS type, nullif(f[12], '') AS study_design,
    CASE WHEN regexp_full_match(f[13], '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-(0[1-9]|1[0-2])')
         THEN f[13] || '-01' ELSE nullif(f[13], '') END AS start,
    CASE WHEN regexp_full_match(f[14], '(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-(0[1-9]|1[0-2])')
         THEN f[14] || '-01' ELSE nullif(f[14], '') END AS completion
  FROM classified WHERE reason IS NULL
)
"""

CLEAN_TRIALS_CTE = "WITH " + TRIAL_CTES

CLEAN_TRIALS_SQL = CLEAN_TRIALS_CTE + "SELECT * FROM clean_trials"

REJECTED_TRIALS_SQL = (
    CLEAN_TRIALS_CTE
    + "SELECT source_file, line_no, value, reason FROM classified WHERE reason IS NOT NULL"
)
