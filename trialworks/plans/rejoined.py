"""Records that a stray line break split over two lines of an export file, put together again.

Either piece alone is rejected by the cleaning. Only the pieces are shuffled, each under the
line number at which its other half would begin, so a pair meets wherever it stands in its
file, and no line is compared with its neighbours otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.csv import ends_in_open_quote, raw_csv_fields
from trialworks.functions.text import evaluate_once
from trialworks.plans.penalties import (
    PENALTY_CTES,
    fill_optional_blanks,
    parse_data_lines,
    penalty_fill_list,
    penalty_records,
    penalty_select_list,
)
from trialworks.plans.trials import TRIAL_CTES, classify_lines, clean_rows
from trialworks.schemas import PENALTY_WIDTH, TRIAL_WIDTH
from trialworks.sources.lines import data_lines
from trialworks.sources.published import published
from trialworks.sources.tables import PENALTY_LINES, TRIAL_LINES, read_table

# What a complete registry line ends in.
RECORD_END = '",,,'


def adjoining_pairs(pieces: DataFrame, is_first: Column | str) -> DataFrame:
    """``(source_file, line_no, first, second)`` for each first piece followed by a second one.

    ``pieces`` holds distinct ``(source_file, line_no, value)`` rows; those that are not first
    pieces are second ones. ``line_no`` is the first line's.
    """
    first = F.col(is_first) if isinstance(is_first, str) else is_first
    meeting = F.when(first, F.col("line_no") + 1).otherwise(F.col("line_no"))
    return (
        pieces.groupBy("source_file", meeting.alias("second_no"))
        .agg(F.max(F.when(first, F.col("value"))).alias("first"), F.max(F.when(~first, F.col("value"))).alias("second"))
        .where(F.col("first").isNotNull() & F.col("second").isNotNull())
        .select("source_file", (F.col("second_no") - 1).alias("line_no"), "first", "second")
    )


def is_trial_piece(value: Column | str) -> Column:
    """Whether a registry line has too few fields to be a record."""
    value = F.col(value) if isinstance(value, str) else value
    tabs = F.length(value) - F.length(F.translate(value, "\t", ""))
    return tabs < TRIAL_WIDTH - 1


def rejoin_trial_pieces(pieces: DataFrame) -> DataFrame:
    """Clean trial rows from ``(source_file, line_no, value)`` pieces of registry lines."""
    pairs = adjoining_pairs(pieces, ~F.col("value").endswith(RECORD_END))
    joined = pairs.select("source_file", "line_no", F.concat("first", "second").alias("value"))
    return clean_rows(classify_lines(joined))


def rejoined_trials_from_lines(lines: DataFrame) -> DataFrame:
    """Clean trial rows of the split records in a raw registry line table."""
    return rejoin_trial_pieces(data_lines(lines).where(is_trial_piece("value")))


def rejoined_penalties_from_lines(lines: DataFrame) -> DataFrame:
    """Clean penalty rows of the split records in a raw penalty line table.

    A first piece ends inside a quoted field. The line break that split it is part of the field.
    """
    read = evaluate_once(data_lines(lines), raw_csv_fields("value"), "raw")
    pieces = read.where(F.size("raw") != PENALTY_WIDTH).select(
        "source_file", "line_no", "value", ends_in_open_quote("raw").alias("open")
    )
    joined = adjoining_pairs(pieces, "open").select(
        "source_file", "line_no", F.concat_ws("\n", "first", "second").alias("value")
    )
    whole = evaluate_once(joined, raw_csv_fields("value"), "raw").where(~ends_in_open_quote("raw"))
    return fill_optional_blanks(penalty_records(parse_data_lines(whole)))


def rejoined_trial_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial records split over two lines, written as a table like the clean trials."""
    rows = rejoined_trials_from_lines(read_table(spark, tables_dir, TRIAL_LINES))
    return published(rows, "rejoined_trial_records")


def rejoined_penalty_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalty records split over two lines, written as a table like the clean penalties."""
    rows = rejoined_penalties_from_lines(read_table(spark, tables_dir, PENALTY_LINES))
    return published(rows, "rejoined_penalty_records")


# DuckDB SQL that states the same rows by comparing each line with the next.
REJOINED_TRIALS_CTES = (
    TRIAL_CTES
    + r""",
rejoined_lines AS (
  SELECT a.source_file, a.line_no, a.value || b.value AS value
  FROM data_lines a JOIN data_lines b ON b.source_file = a.source_file AND b.line_no = a.line_no + 1
  WHERE NOT suffix(a.value, '",,,') AND suffix(b.value, '",,,')
    AND len(string_split(a.value, chr(9))) < 14 AND len(string_split(b.value, chr(9))) < 14
),
"""
    + TRIAL_CTES[TRIAL_CTES.index("split_lines AS") :]
    .replace("FROM data_lines", "FROM rejoined_lines")
    .replace("split_lines", "rejoined_split_lines")
    .replace("classified", "rejoined_classified")
    .replace("clean_trials", "rejoined_trials")
)

REJOINED_TRIAL_RECORDS_SQL = "WITH " + REJOINED_TRIALS_CTES + "SELECT * FROM rejoined_trials"

_CSV_FIELDS = PENALTY_CTES[PENALTY_CTES.index("CASE WHEN value = ''") : PENALTY_CTES.index(" AS f\n")]

REJOINED_PENALTY_RECORDS_SQL = (
    "WITH "
    + PENALTY_CTES
    + r""",
quoted_lines AS (
  SELECT *, regexp_extract_all(',' || value, ',("(?:[^"]|"")*(?:"|$)[^,]*|[^,]*)', 1)[-1] AS last_field FROM p_parsed
),
halves AS (SELECT *, regexp_full_match(last_field, '"(?:[^"]|"")*') AS open FROM quoted_lines WHERE len(f) <> 34),
joined_lines AS (
  SELECT a.source_file, a.line_no, a.value || chr(10) || b.value AS value
  FROM halves a JOIN halves b ON b.source_file = a.source_file AND b.line_no = a.line_no + 1
  WHERE a.open AND NOT b.open
),
joined_records AS (
  SELECT source_file, line_no, """
    + _CSV_FIELDS
    + r""" AS f,
    regexp_extract_all(',' || value, ',("(?:[^"]|"")*(?:"|$)[^,]*|[^,]*)', 1)[-1] AS last_field
  FROM joined_lines
),
named AS (
  SELECT source_file, line_no, """
    + penalty_select_list()
    + r"""
  FROM joined_records WHERE len(f) = 34 AND NOT regexp_full_match(last_field, '"(?:[^"]|"")*')
)
SELECT source_file, line_no, """
    + penalty_fill_list()
    + " FROM named"
)
