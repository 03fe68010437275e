"""Cleaning the penalty register export.

Each data line is one quoted CSV record of 34 fields (see :mod:`trialworks.functions.csv`).
Records with any other number of fields, such as the two halves of a description that
holds a line break, go to the malformed quarantine. Kept records get their penalty
date reformatted from ``yyyyMMdd`` to ``yyyy-MM-dd`` and blank optional fields marked
with the text ``None``. All of it is one projection over the distinct data lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.csv import csv_fields
from trialworks.functions.dates import compact_date_to_iso
from trialworks.functions.text import evaluate_once, fill_blank, name_fields
from trialworks.schemas import BLANK_MARKER, PENALTY_COLUMNS, PENALTY_FILLED_COLUMNS, PENALTY_WIDTH
from trialworks.sources.lines import data_lines
from trialworks.sources.tables import PENALTY_LINES, read_table

_KEY = ["source_file", "line_no"]


def parse_data_lines(data: DataFrame) -> DataFrame:
    """Adds ``fields`` and ``n_fields`` to ``(source_file, line_no, value)`` penalty data lines."""
    parsed = evaluate_once(data.select(*_KEY, "value"), csv_fields("value"), "fields")
    return parsed.withColumn("n_fields", F.size("fields"))


def parse_penalty_lines(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, value, fields, n_fields)`` for every distinct penalty data line."""
    return parse_data_lines(data_lines(lines))


def malformed_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines without exactly 34 fields, with the number of fields read."""
    return parsed.where(F.col("n_fields") != PENALTY_WIDTH).select(
        *_KEY, "value", F.col("n_fields").cast("int").alias("n_fields")
    )


def penalty_records(parsed: DataFrame) -> DataFrame:
    """The 34-field records as named columns, penalty date reformatted, blanks not yet marked."""
    named = parsed.where(F.col("n_fields") == PENALTY_WIDTH).select(
        *_KEY, *name_fields("fields", PENALTY_COLUMNS)
    )
    return named.withColumn("penalty_date", compact_date_to_iso("penalty_date"))


def fill_optional_blanks(records: DataFrame) -> DataFrame:
    """Marks '' in the optional columns with the text 'None'; other columns keep ''."""
    return records.select(
        *[
            fill_blank(c, BLANK_MARKER).alias(c) if c in PENALTY_FILLED_COLUMNS else F.col(c)
            for c in records.columns
        ]
    )


def outcome_rows(parsed: DataFrame) -> DataFrame:
    """Every parsed line once, with ``table_name``: where it belongs.

    Rows of ``clean_penalties`` have the named columns, those of ``malformed_penalty_lines`` have
    ``value`` and ``n_fields``; the others are NULL.
    """
    kept = F.col("n_fields") == PENALTY_WIDTH
    fields = F.when(kept, F.col("fields"))
    named = parsed.select(*_KEY, "value", "n_fields", *name_fields(fields, PENALTY_COLUMNS))
    named = named.withColumn("penalty_date", compact_date_to_iso("penalty_date"))
    return fill_optional_blanks(named).select(
        *_KEY,
        F.when(~kept, F.col("value")).alias("value"),
        F.when(~kept, F.col("n_fields").cast("int")).alias("n_fields"),
        *PENALTY_COLUMNS,
        F.when(kept, F.lit("clean_penalties")).otherwise(F.lit("malformed_penalty_lines")).alias("table_name"),
    )


def clean_penalties_from_lines(lines: DataFrame) -> DataFrame:
    """Clean penalty rows from a raw penalty line table."""
    return fill_optional_blanks(penalty_records(parse_penalty_lines(lines)))


def malformed_penalty_lines_from_lines(lines: DataFrame) -> DataFrame:
    """Penalty data lines that do not read as exactly 34 fields, with the count read."""
    return malformed_rows(parse_penalty_lines(lines))


def clean_penalties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """34 named string columns per well-formed penalty record."""
    return clean_penalties_from_lines(read_table(spark, tables_dir, PENALTY_LINES))


def malformed_penalty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of penalty data lines without exactly 34 fields."""
    return malformed_penalty_lines_from_lines(read_table(spark, tables_dir, PENALTY_LINES))


def penalty_select_list() -> str:
    """DuckDB select list that names the fields ``f`` of a record and reformats its date."""
    cols = []
    for i, name in enumerate(PENALTY_COLUMNS, start=1):
        c = f"f[{i}]"
        if name == "penalty_date":
            c = f"CASE WHEN length({c}) = 8 THEN {c}[1:4] || '-' || {c}[5:6] || '-' || {c}[7:8] ELSE {c} END"
        cols.append(f"{c} AS {name}")
    return ",\n    ".join(cols)


def penalty_fill_list() -> str:
    """DuckDB select list that marks blanks in the optional columns."""
    return ",\n    ".join(
        f"CASE WHEN {c} = '' THEN 'None' ELSE {c} END AS {c}" if c in PENALTY_FILLED_COLUMNS else c
        for c in PENALTY_COLUMNS
    )


# DuckDB SQL over the raw table ``penalty_lines`` that states what the cleaning returns.
# A comma is put before the line so that every field is matched together with the comma
# before it; a quoted field is then unquoted and its doubled quotes undone. PENALTY_CTES
# (without WITH) ends in ``p_parsed`` (fields per data line), ``p_records`` (34-field
# records, date reformatted, blanks not yet marked) and ``clean_penalties``.
PENALTY_CTES = r"""
p_file_lines AS (
  SELECT source_file, line_no,
         CASE WHEN suffix(v, chr(13)) THEN left(v, length(v) - 1) ELSE v END AS value
  FROM (SELECT source_file, line_no, arg_max(value, (loaded_at, line_id)) AS v
        FROM penalty_lines GROUP BY source_file, line_no)
),
p_headers AS (SELECT source_file, value AS header FROM p_file_lines WHERE line_no = 0),
p_flagged_lines AS (
  SELECT l.*, EXISTS (SELECT 1 FROM p_headers h
                      WHERE h.source_file = l.source_file AND h.header = l.value) AS is_header
  FROM p_file_lines l
),
p_parsed AS (
  SELECT source_file, line_no, value,
    CASE WHEN value = '' THEN []::VARCHAR[] ELSE list_transform(
      regexp_extract_all(',' || value, ',("(?:[^"]|"")*(?:"|$)[^,]*|[^,]*)', 1),
      lambda x: CASE WHEN starts_with(x, '"')
                THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"?((?s:.*))$', 1), '""', '"')
                     || regexp_extract(x, '^"((?:[^"]|"")*)"?((?s:.*))$', 2)
                ELSE x END) END AS f
  FROM p_flagged_lines WHERE NOT is_header
),
""" + "p_records AS (\n  SELECT source_file, line_no,\n    " + penalty_select_list() + """
  FROM p_parsed WHERE len(f) = 34
),
clean_penalties AS (
  SELECT source_file, line_no,
    """ + penalty_fill_list() + """
  FROM p_records
)
"""

CLEAN_PENALTIES_SQL = "WITH " + PENALTY_CTES + "SELECT * FROM clean_penalties"

MALFORMED_PENALTY_LINES_SQL = (
    "WITH " + PENALTY_CTES
    + "SELECT source_file, line_no, value, CAST(len(f) AS INTEGER) AS n_fields FROM p_parsed WHERE len(f) <> 34"
)
