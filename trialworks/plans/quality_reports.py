"""Quality checks of the registry and penalty exports.

These reproduce, as tables, the checks an analyst would otherwise print while cleaning:
blank fields, id lengths, value domains, date shapes, stray headers and repeated ids,
and the accounting of every loaded line through the cleaning stages. Profiles are one
aggregate pass each; listings are filters over the same data lines the cleaning reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.csv import csv_fields
from trialworks.functions.text import blank_to_null
from trialworks.operators.aggregates import all_rows, any_row
from trialworks.operators.quality import (
    blank_profile,
    counts_as_rows,
    date_format_check,
    date_shape_profile,
    domain_violations,
    fill_audit,
    reconcile_counts,
)
from trialworks.plans.penalties import PENALTY_CTES, parse_penalty_lines, penalty_records
from trialworks.plans.trials import TRIAL_CTES, classify_lines, clean_rows, clean_trials
from trialworks.schemas import (
    BLANK_MARKER,
    PENALTY_COLUMNS,
    PENALTY_FILLED_COLUMNS,
    PENALTY_WIDTH,
    TRIAL_COLUMNS,
    TRIAL_ID_LENGTH,
    TRIAL_REJECT_REASONS,
    TRIAL_STATUSES,
    TRIAL_TYPES,
    TRIAL_WIDTH,
)
from trialworks.sources.lines import data_lines, flagged_file_lines
from trialworks.sources.tables import PENALTY_LINES, TRIAL_LINES, read_table


def _trial_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_lines(data_lines(read_table(spark, tables_dir, TRIAL_LINES)))


# --- registry line checks -----------------------------------------------------------------


def trial_rows_with_blanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines with at least one field exactly '' among their first 14, and how many."""
    lines = _trial_data_lines(spark, tables_dir)
    n_blank = F.size(F.filter(F.slice("fields", 1, TRIAL_WIDTH), lambda x: x == ""))
    return lines.select("source_file", "line_no", n_blank.cast("int").alias("n_blank")).where(
        F.col("n_blank") > 0
    )


def invalid_trial_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose first field is blank or not exactly 11 characters long."""
    lines = _trial_data_lines(spark, tables_dir)
    first = blank_to_null(F.get(F.col("fields"), 0))
    return lines.select("source_file", "line_no", first.alias("id")).where(
        ~F.length("id").eqNullSafe(TRIAL_ID_LENGTH)
    )


def status_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows whose status is NULL or not one of the fourteen registry codes."""
    rows = domain_violations(clean_trials(spark, tables_dir), "status", TRIAL_STATUSES, null_allowed=False)
    return rows.select("source_file", "line_no", "status")


def type_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows whose study type is present but not one of the three allowed types."""
    rows = domain_violations(clean_trials(spark, tables_dir), "type", TRIAL_TYPES, null_allowed=True)
    return rows.select("source_file", "line_no", "type")


def trial_date_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes ('null', 'month', 'day', 'other') of start and completion among lines that
    pass the id and width tests; all eight (column, shape) rows, zeros included."""
    lines = _trial_data_lines(spark, tables_dir)
    first = blank_to_null(F.get(F.col("fields"), 0))
    passing = lines.where(
        (F.length(first) == TRIAL_ID_LENGTH) & (F.size("fields") >= TRIAL_WIDTH)
    ).select(
        blank_to_null(F.get(F.col("fields"), 12)).alias("start"),
        blank_to_null(F.get(F.col("fields"), 13)).alias("completion"),
    )
    return date_shape_profile(passing, ["start", "completion"])


def trial_date_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean date column: day-shaped values, invalid values and NULLs."""
    return date_format_check(clean_trials(spark, tables_dir), ["start", "completion"])


def stray_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines after line 0 whose text equals their file's header."""
    flagged = flagged_file_lines(read_table(spark, tables_dir, TRIAL_LINES))
    return flagged.where(F.col("is_header") & (F.col("line_no") > 0)).select("source_file", "line_no")


def duplicate_study_id_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows whose id occurs in two or more clean rows, with that number.

    Counted per id with a partial aggregate first, then joined back to the rows: a
    window over the id would put every row of a very frequent id into one task.
    """
    trials = clean_trials(spark, tables_dir).select("id", "source_file", "line_no")
    counts = (
        trials.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("__id"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
    )
    return trials.join(counts, trials["id"] == counts["__id"], "inner").select(
        "id", "source_file", "line_no", "n_rows"
    )


def trial_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: whether all data lines have valid-length ids, whether any field of a clean row
    is '', and the number of data lines."""
    lines = _trial_data_lines(spark, tables_dir)
    first = blank_to_null(F.get(F.col("fields"), 0))
    counted = lines.agg(
        all_rows(F.length(first) == TRIAL_ID_LENGTH).alias("all_ids_valid"),
        F.count(F.lit(1)).alias("n_data_lines"),
    )
    # Both sides are a single row.
    return counted.crossJoin(blank_left_flag(clean_rows(lines))).select(
        "all_ids_valid", "any_blank_after_clean", "n_data_lines"
    )


def blank_left_flag(clean: DataFrame) -> DataFrame:
    """``(any_blank_after_clean)``: whether any field of any clean row is ''."""
    return clean.agg(any_row(F.array_contains(F.array(*TRIAL_COLUMNS), "")).alias("any_blank_after_clean"))


def trial_stage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded registry line accounted for: repeats, headers, kept and each reject reason.

    The nine counts come from two aggregates: one over the raw rows and one pass over the
    distinct, header-flagged and classified lines.
    """
    raw = read_table(spark, tables_dir, TRIAL_LINES)
    lines = classify_lines(flagged_file_lines(raw), key=["source_file", "line_no", "is_header"])
    data = ~F.col("is_header")
    stages = {
        "distinct_lines": F.lit(True),
        "header": F.col("is_header"),
        "data": data,
        "kept": data & F.col("reason").isNull(),
        **{r: data & (F.col("reason") == r) for r in TRIAL_REJECT_REASONS},
    }
    return reconcile_counts(lines, stages, loaded=raw)


# --- penalty record checks ----------------------------------------------------------------


def _penalty_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty_records(parse_penalty_lines(read_table(spark, tables_dir, PENALTY_LINES)))


def penalty_blank_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank ('') values in each of the 34 columns of the kept records, before marking."""
    return blank_profile(_penalty_records(spark, tables_dir), PENALTY_COLUMNS)


def penalty_fill_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per marked column: blanks before, blanks after and 'None' values after marking."""
    return fill_audit(_penalty_records(spark, tables_dir), PENALTY_FILLED_COLUMNS, BLANK_MARKER)


def penalty_date_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw penalty dates of kept records: 'blank', 'eight' (reformatted), 'eight_digits', 'other'."""
    parsed = parse_penalty_lines(read_table(spark, tables_dir, PENALTY_LINES))
    raw = parsed.where(F.col("n_fields") == PENALTY_WIDTH).select(
        F.get(F.col("fields"), PENALTY_COLUMNS.index("penalty_date")).alias("d")
    )
    d = F.col("d")
    counts = {
        ("blank",): d == "",
        ("eight",): F.length(d) == 8,
        ("eight_digits",): (F.length(d) == 8) & d.rlike("^[0-9]{8}$"),
        ("other",): (d != "") & (F.length(d) != 8),
    }
    return counts_as_rows(raw, counts, ["shape"])


def penalty_stage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded penalty line accounted for: repeats, headers, parsed and malformed."""
    raw = read_table(spark, tables_dir, PENALTY_LINES)
    lines = flagged_file_lines(raw).select("is_header", F.size(csv_fields("value")).alias("n_fields"))
    data = ~F.col("is_header")
    stages = {
        "distinct_lines": F.lit(True),
        "header": F.col("is_header"),
        "parsed": data & (F.col("n_fields") == PENALTY_WIDTH),
        "malformed": data & (F.col("n_fields") != PENALTY_WIDTH),
    }
    return reconcile_counts(lines, stages, loaded=raw)


# --- DuckDB SQL over the raw tables, stating what each check returns ----------------------

_T = "WITH " + TRIAL_CTES
_P = "WITH " + PENALTY_CTES

TRIAL_ROWS_WITH_BLANKS_SQL = _T + """
SELECT source_file, line_no, n_blank FROM (
  SELECT source_file, line_no, CAST(len(list_filter(f[1:14], lambda x: x = '')) AS INTEGER) AS n_blank
  FROM split_lines)
WHERE n_blank > 0"""

INVALID_TRIAL_IDS_SQL = _T + """
SELECT source_file, line_no, nullif(f[1], '') AS id FROM split_lines
WHERE nullif(f[1], '') IS NULL OR length(f[1]) <> 11"""

STATUS_DOMAIN_VIOLATIONS_SQL = _T + """
SELECT source_file, line_no, status FROM clean_trials
WHERE status IS NULL OR status NOT IN (""" + ", ".join(f"'{s}'" for s in TRIAL_STATUSES) + ")"

TYPE_DOMAIN_VIOLATIONS_SQL = _T + """
SELECT source_file, line_no, type FROM clean_trials
WHERE type IS NOT NULL AND type NOT IN (""" + ", ".join(f"'{s}'" for s in TRIAL_TYPES) + ")"

TRIAL_DATE_SHAPES_SQL = _T + """,
passing AS (SELECT nullif(f[13], '') AS s, nullif(f[14], '') AS c FROM split_lines
            WHERE length(f[1]) = 11 AND len(f) >= 14),
shapes AS (
  SELECT 'start' AS column_name,
         CASE WHEN s IS NULL THEN 'null' WHEN length(s) = 7 THEN 'month' WHEN length(s) = 10 THEN 'day' ELSE 'other' END AS shape
  FROM passing
  UNION ALL
  SELECT 'completion',
         CASE WHEN c IS NULL THEN 'null' WHEN length(c) = 7 THEN 'month' WHEN length(c) = 10 THEN 'day' ELSE 'other' END
  FROM passing
),
classes AS (SELECT * FROM (VALUES ('start'), ('completion')) a(column_name),
                          (VALUES ('null'), ('month'), ('day'), ('other')) b(shape))
SELECT k.column_name, k.shape, count(s.shape) AS n
FROM classes k LEFT JOIN shapes s ON s.column_name = k.column_name AND s.shape = k.shape
GROUP BY k.column_name, k.shape"""

TRIAL_DATE_FORMAT_CHECK_SQL = _T + """
SELECT 'start' AS column_name,
       count_if(length(start) = 10 AND substr(start, 5, 1) = '-' AND substr(start, 8, 1) = '-') AS n_day_shaped,
       count_if(start IS NOT NULL AND NOT (length(start) = 10 OR (length(start) = 7 AND substr(start, 5, 1) = '-'))) AS n_invalid,
       count_if(start IS NULL) AS n_null
FROM clean_trials
UNION ALL
SELECT 'completion',
       count_if(length(completion) = 10 AND substr(completion, 5, 1) = '-' AND substr(completion, 8, 1) = '-'),
       count_if(completion IS NOT NULL AND NOT (length(completion) = 10 OR (length(completion) = 7 AND substr(completion, 5, 1) = '-'))),
       count_if(completion IS NULL)
FROM clean_trials"""

STRAY_HEADER_ROWS_SQL = _T + """
SELECT source_file, line_no FROM flagged_lines WHERE is_header AND line_no > 0"""

DUPLICATE_STUDY_ID_ROWS_SQL = _T + """
SELECT id, source_file, line_no, n_rows FROM (
  SELECT id, source_file, line_no, count(*) OVER (PARTITION BY id) AS n_rows
  FROM clean_trials WHERE id IS NOT NULL)
WHERE n_rows >= 2"""

TRIAL_QUALITY_FLAGS_SQL = _T + """
SELECT coalesce(bool_and(coalesce(length(nullif(f[1], '')) = 11, false)), true) AS all_ids_valid,
       (SELECT coalesce(bool_or(id = '' OR study_title = '' OR acronym = '' OR status = ''
               OR conditions = '' OR interventions = '' OR sponsor = '' OR collaborators = ''
               OR enrollment = '' OR funder_type = '' OR type = '' OR study_design = ''
               OR start = '' OR completion = ''), false) FROM clean_trials) AS any_blank_after_clean,
       count(*) AS n_data_lines
FROM split_lines"""

TRIAL_STAGE_RECONCILIATION_SQL = _T + """
SELECT 'loaded' AS stage, (SELECT count(*) FROM trial_lines) AS n
UNION ALL SELECT 'distinct_lines', (SELECT count(*) FROM flagged_lines)
UNION ALL SELECT 'header', (SELECT count(*) FROM flagged_lines WHERE is_header)
UNION ALL SELECT 'data', (SELECT count(*) FROM flagged_lines WHERE NOT is_header)
UNION ALL SELECT 'kept', (SELECT count(*) FROM classified WHERE reason IS NULL)
UNION ALL SELECT 'bad_id', (SELECT count(*) FROM classified WHERE reason = 'bad_id')
UNION ALL SELECT 'short_row', (SELECT count(*) FROM classified WHERE reason = 'short_row')
UNION ALL SELECT 'bad_start', (SELECT count(*) FROM classified WHERE reason = 'bad_start')
UNION ALL SELECT 'bad_completion', (SELECT count(*) FROM classified WHERE reason = 'bad_completion')"""

PENALTY_BLANK_PROFILE_SQL = _P + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} = '') AS n_blank FROM p_records" for c in PENALTY_COLUMNS
)

PENALTY_FILL_AUDIT_SQL = _P + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT count_if({c} = '') FROM p_records) AS n_before, "
    f"(SELECT count_if({c} = '') FROM clean_penalties) AS n_after, "
    f"(SELECT count_if({c} = 'None') FROM clean_penalties) AS n_none_after"
    for c in PENALTY_FILLED_COLUMNS
)

PENALTY_DATE_SHAPES_SQL = _P + """,
raw_dates AS (SELECT f[7] AS d FROM p_parsed WHERE len(f) = 34)
SELECT 'blank' AS shape, count_if(d = '') AS n FROM raw_dates
UNION ALL SELECT 'eight', count_if(length(d) = 8) FROM raw_dates
UNION ALL SELECT 'eight_digits', count_if(length(d) = 8 AND regexp_full_match(d, '[0-9]{8}')) FROM raw_dates
UNION ALL SELECT 'other', count_if(d <> '' AND length(d) <> 8) FROM raw_dates"""

PENALTY_STAGE_RECONCILIATION_SQL = _P + """
SELECT 'loaded' AS stage, (SELECT count(*) FROM penalty_lines) AS n
UNION ALL SELECT 'distinct_lines', (SELECT count(*) FROM p_flagged_lines)
UNION ALL SELECT 'header', (SELECT count(*) FROM p_flagged_lines WHERE is_header)
UNION ALL SELECT 'parsed', (SELECT count(*) FROM p_parsed WHERE len(f) = 34)
UNION ALL SELECT 'malformed', (SELECT count(*) FROM p_parsed WHERE len(f) <> 34)"""
