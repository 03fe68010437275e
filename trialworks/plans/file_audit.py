"""Audits of the export files as they were loaded.

Loading jobs may write a file late, load it twice or deliver lines that repeat inside a
file. These reports look at the raw line tables directly. Keys always include the line
number or the line text, so one very large file spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.dates import export_date_of
from trialworks.plans.penalties import PENALTY_CTES
from trialworks.plans.trials import TRIAL_CTES, classify_lines
from trialworks.operators.indexing import with_row_index
from trialworks.sources.lines import data_lines, distinct_file_lines, flagged_file_lines
from trialworks.sources.tables import PENALTY_LINES, TRIAL_LINES, read_table


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``(source_file, value, n_copies, first_line_no)`` for data texts on 2+ line numbers of a file.

    Repeated loads of a file are not copies: the lines are first reduced to one row per
    (file, line number).
    """
    return (
        data_lines(lines)
        .groupBy("source_file", "value")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("n_copies") >= 2)
    )


def duplicate_trial_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry data lines repeated within the same export file."""
    return repeated_lines(read_table(spark, tables_dir, TRIAL_LINES))


def penalty_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalty data lines that occur more than once in the same file."""
    return repeated_lines(read_table(spark, tables_dir, PENALTY_LINES))


def late_loaded_files(spark: SparkSession, tables_dir: str, threshold_hours: float = 7 * 24) -> DataFrame:
    """Per load of a registry file (its line 0): hours from writing to loading, and lateness."""
    first_lines = read_table(spark, tables_dir, TRIAL_LINES).where(F.col("line_no") == 0)
    lag = (F.unix_micros("loaded_at") - F.unix_micros("file_modified")) / F.lit(3_600_000_000.0)
    return first_lines.select(
        "source_file", "loaded_at", lag.alias("lag_hours")
    ).withColumn("is_late", F.col("lag_hours") > F.lit(float(threshold_hours)))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry files loaded more than once, when, and whether every load holds the same lines.

    Each ``(file, line_no, value)`` is counted first; a file's loads agree exactly when
    every such count equals the number of loads, i.e. min = max = loads. Two aggregates,
    no join, and the first is keyed by line so a big file is spread out.
    """
    raw = read_table(spark, tables_dir, TRIAL_LINES)
    per_line = raw.groupBy("source_file", "line_no", "value").agg(
        F.count(F.lit(1)).alias("c"),
        F.min("loaded_at").alias("first_at"),
        F.max("loaded_at").alias("last_at"),
    )
    is_first = F.col("line_no") == 0
    per_file = per_line.groupBy("source_file").agg(
        F.sum(F.when(is_first, F.col("c"))).alias("n_loads"),
        F.min(F.when(is_first, F.col("first_at"))).alias("first_loaded_at"),
        F.max(F.when(is_first, F.col("last_at"))).alias("last_loaded_at"),
        F.min("c").alias("__min"),
        F.max("c").alias("__max"),
    )
    return per_file.where(F.col("n_loads") >= 2).select(
        "source_file",
        "n_loads",
        "first_loaded_at",
        "last_loaded_at",
        ((F.col("__min") == F.col("n_loads")) & (F.col("__max") == F.col("n_loads"))).alias("identical"),
    )


def export_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registry file: lines, header lines, kept and rejected rows, and loads."""
    raw = read_table(spark, tables_dir, TRIAL_LINES)
    lines = classify_lines(flagged_file_lines(raw), key=["source_file", "line_no", "is_header"])
    data = ~F.col("is_header")
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_header")).alias("n_header"),
        F.count_if(data & F.col("reason").isNull()).alias("n_kept"),
        F.count_if(data & F.col("reason").isNotNull()).alias("n_rejected"),
    )
    loads = (
        raw.where(F.col("line_no") == 0)
        .groupBy(F.col("source_file").alias("__file"))
        .agg(F.count(F.lit(1)).alias("n_loads"))
    )
    joined = per_file.join(loads, per_file["source_file"] == loads["__file"], "left")
    return joined.select(
        "source_file",
        export_date_of("source_file").alias("export_date"),
        "n_lines",
        "n_header",
        "n_kept",
        "n_rejected",
        F.coalesce("n_loads", F.lit(0)).cast("bigint").alias("n_loads"),
    )


def numbered_trial_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct registry file line with its gap-free position in (file, line) order."""
    lines = distinct_file_lines(read_table(spark, tables_dir, TRIAL_LINES))
    numbered = with_row_index(lines, ["source_file"], "line_no")
    return numbered.select("source_file", "line_no", "row_index", "value")


# --- DuckDB SQL over the raw tables, stating what each audit returns ----------------------

_T = "WITH " + TRIAL_CTES

DUPLICATE_TRIAL_LINES_SQL = _T + """
SELECT source_file, value, count(*) AS n_copies, min(line_no) AS first_line_no
FROM data_lines GROUP BY source_file, value HAVING count(*) >= 2"""

PENALTY_DUPLICATE_RECORDS_SQL = "WITH " + PENALTY_CTES + """
SELECT source_file, value, count(*) AS n_copies, min(line_no) AS first_line_no
FROM p_flagged_lines WHERE NOT is_header GROUP BY source_file, value HAVING count(*) >= 2"""

LATE_LOADED_FILES_SQL = """
SELECT source_file, loaded_at, (epoch_us(loaded_at) - epoch_us(file_modified)) / 3600000000.0 AS lag_hours,
       (epoch_us(loaded_at) - epoch_us(file_modified)) / 3600000000.0 > 168 AS is_late
FROM trial_lines WHERE line_no = 0"""

REDELIVERED_FILES_SQL = """
WITH loads AS (
  SELECT source_file, count(*) AS n_loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM trial_lines WHERE line_no = 0 GROUP BY source_file HAVING count(*) >= 2
),
per_line AS (SELECT source_file, line_no, value, count(*) AS c FROM trial_lines GROUP BY ALL)
SELECT l.source_file, l.n_loads, l.first_loaded_at, l.last_loaded_at,
       bool_and(p.c = l.n_loads) AS identical
FROM loads l JOIN per_line p USING (source_file)
GROUP BY l.source_file, l.n_loads, l.first_loaded_at, l.last_loaded_at"""

EXPORT_FILE_SUMMARY_SQL = _T + """
SELECT f.source_file,
       CAST(regexp_extract(f.source_file, 'export_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS export_date,
       count(*) AS n_lines, count_if(f.is_header) AS n_header,
       count_if(NOT f.is_header AND c.reason IS NULL) AS n_kept,
       count_if(NOT f.is_header AND c.reason IS NOT NULL) AS n_rejected,
       (SELECT count(*) FROM trial_lines t WHERE t.source_file = f.source_file AND t.line_no = 0) AS n_loads
FROM flagged_lines f LEFT JOIN classified c USING (source_file, line_no)
GROUP BY f.source_file"""

NUMBERED_TRIAL_LINES_SQL = _T + """
SELECT source_file, line_no, row_number() OVER (ORDER BY source_file, line_no) - 1 AS row_index, value
FROM file_lines"""


def rejected_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected registry lines per export file and reason, to spot a bad delivery at a glance."""
    rejected = classify_lines(data_lines(read_table(spark, tables_dir, TRIAL_LINES))).where(
        F.col("reason").isNotNull()
    )
    return rejected.groupBy(
        "source_file", export_date_of("source_file").alias("export_date"), "reason"
    ).agg(F.count(F.lit(1)).alias("n"))


REJECTED_LINES_BY_FILE_SQL = _T + """
SELECT source_file,
       CAST(regexp_extract(source_file, 'export_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS export_date,
       reason, count(*) AS n
FROM classified WHERE reason IS NOT NULL GROUP BY ALL"""
