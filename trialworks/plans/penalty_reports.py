"""Reports over the clean penalty table.

Amounts are read with :func:`trialworks.functions.numbers.parse_money` and summed as
``decimal(38,2)``, so totals are exact. The two largest parent companies hold about a
quarter of all records; every grouping here is a partial-then-final aggregate, so they
are reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.numbers import MONEY_TYPE, parse_money
from trialworks.operators.aggregates import frequency
from trialworks.plans.penalties import PENALTY_CTES, clean_penalties
from trialworks.plans.trials import TRIAL_CTES, clean_trials
from trialworks.schemas import ADJUSTED_AMOUNT, PENALTY_AMOUNT_COLUMNS


def _with_adjusted(penalties: DataFrame) -> DataFrame:
    return penalties.withColumn("__adjusted", parse_money(ADJUSTED_AMOUNT))


def _penalty_totals(*extra):
    return [
        F.count(F.lit(1)).alias("num_penalties"),
        F.sum("__adjusted").alias("total_adjusted"),
        *extra,
    ]


def penalty_totals_by_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalties, total adjusted amount and unreadable amounts per parent company."""
    rows = _with_adjusted(clean_penalties(spark, tables_dir))
    return rows.groupBy("parent_company").agg(
        *_penalty_totals(F.count_if(F.col("__adjusted").isNull()).alias("n_unparsed"))
    )


def penalties_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalties and total adjusted amount per penalty year text, in year order."""
    rows = _with_adjusted(clean_penalties(spark, tables_dir))
    return rows.groupBy("penalty_year").agg(*_penalty_totals()).orderBy("penalty_year")


def penalty_offense_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalties, total adjusted amount and distinct parents per offense group and primary offense."""
    rows = _with_adjusted(clean_penalties(spark, tables_dir))
    return rows.groupBy("offense_group", "primary_offense").agg(
        *_penalty_totals(F.count_distinct("parent_company").alias("num_parents"))
    )


def penalty_rollup_parent_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per (parent, year), per parent and overall, labelled by level.

    A rollup: the rolled-up levels carry NULL keys, which ``grouping_id`` tells apart
    from a real '' parent or year.
    """
    rows = _with_adjusted(clean_penalties(spark, tables_dir))
    rolled = rows.rollup("parent_company", "penalty_year").agg(
        *_penalty_totals(), F.grouping_id().alias("__gid")
    )
    level = (
        F.when(F.col("__gid") == 0, F.lit("parent_year"))
        .when(F.col("__gid") == 1, F.lit("parent"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(
        level.alias("level"), "parent_company", "penalty_year", "num_penalties", "total_adjusted"
    )


def pharma_sponsor_penalty_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial sponsors that are penalised parent companies, with their trials and penalties.

    Both sides are aggregated to one row per name before the join, so counts are never
    multiplied by it and neither hot sponsors nor hot parents reach the join.
    """
    trials = clean_trials(spark, tables_dir).where(F.col("sponsor").isNotNull())
    trial_counts = frequency(trials, "sponsor", name="num_trials")
    penalties = _with_adjusted(clean_penalties(spark, tables_dir))
    penalty_counts = penalties.groupBy(F.col("parent_company").alias("parent")).agg(
        *_penalty_totals()
    )
    joined = trial_counts.join(
        penalty_counts, trial_counts["sponsor"] == penalty_counts["parent"], "inner"
    )
    return joined.select("sponsor", "num_trials", "num_penalties", "total_adjusted")


def penalty_amount_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record and amount column whose text is not readable money."""
    rows = clean_penalties(spark, tables_dir)
    stacked = rows.select(
        "source_file",
        "line_no",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"))
                    for c in PENALTY_AMOUNT_COLUMNS
                ]
            )
        ),
    )
    return stacked.where(parse_money("raw").isNull())


# --- DuckDB SQL over the raw tables, stating what each report returns ---------------------

PENALTIES_WITH_MONEY = "WITH " + PENALTY_CTES + """,
money AS (
  SELECT *,
    CASE WHEN regexp_full_match(penalty_amount_adjusted_for_eliminating_multiple_counting,
                                '\\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\\.[0-9]{1,2})?')
         THEN CAST(replace(replace(penalty_amount_adjusted_for_eliminating_multiple_counting, '$', ''), ',', '')
                   AS DECIMAL(38, 2)) END AS adjusted
  FROM clean_penalties
)
"""

PENALTY_TOTALS_BY_PARENT_SQL = PENALTIES_WITH_MONEY + """
SELECT parent_company, count(*) AS num_penalties, sum(adjusted) AS total_adjusted,
       count_if(adjusted IS NULL) AS n_unparsed
FROM money GROUP BY parent_company"""

PENALTIES_PER_YEAR_SQL = PENALTIES_WITH_MONEY + """
SELECT penalty_year, count(*) AS num_penalties, sum(adjusted) AS total_adjusted
FROM money GROUP BY penalty_year ORDER BY penalty_year"""

PENALTY_OFFENSE_GROUPS_SQL = PENALTIES_WITH_MONEY + """
SELECT offense_group, primary_offense, count(*) AS num_penalties, sum(adjusted) AS total_adjusted,
       count(DISTINCT parent_company) AS num_parents
FROM money GROUP BY offense_group, primary_offense"""

PENALTY_ROLLUP_PARENT_YEAR_SQL = PENALTIES_WITH_MONEY + """
SELECT CASE grouping(parent_company, penalty_year) WHEN 0 THEN 'parent_year' WHEN 1 THEN 'parent'
            ELSE 'total' END AS level,
       parent_company, penalty_year, count(*) AS num_penalties, sum(adjusted) AS total_adjusted
FROM money GROUP BY ROLLUP (parent_company, penalty_year)"""

PHARMA_SPONSOR_PENALTY_EXPOSURE_SQL = (
    "WITH " + TRIAL_CTES + ",\n" + PENALTIES_WITH_MONEY[len("WITH "):] + """
SELECT t.sponsor, t.num_trials, p.num_penalties, p.total_adjusted
FROM (SELECT sponsor, count(*) AS num_trials FROM clean_trials WHERE sponsor IS NOT NULL GROUP BY sponsor) t
JOIN (SELECT parent_company, count(*) AS num_penalties, sum(adjusted) AS total_adjusted
      FROM money GROUP BY parent_company) p ON p.parent_company = t.sponsor"""
)

PENALTY_AMOUNT_PARSE_ERRORS_SQL = "WITH " + PENALTY_CTES + """
SELECT source_file, line_no, column_name, raw FROM (
  SELECT source_file, line_no, 'penalty_amount' AS column_name, penalty_amount AS raw FROM clean_penalties
  UNION ALL
  SELECT source_file, line_no, 'subtraction_from_penalty', subtraction_from_penalty FROM clean_penalties
  UNION ALL
  SELECT source_file, line_no, 'penalty_amount_adjusted_for_eliminating_multiple_counting',
         penalty_amount_adjusted_for_eliminating_multiple_counting FROM clean_penalties)
WHERE NOT regexp_full_match(raw, '\\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\\.[0-9]{1,2})?')"""


def sponsor_penalty_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per penalised parent company and year: its penalties and adjusted total next to the
    trials it sponsored that started that year (exact name match, as in the other reports).

    Both sides are aggregated to one row per (name, year) before a full outer join on
    name and year, so neither a hot sponsor nor a hot parent meets the join row by row.
    """
    trials = clean_trials(spark, tables_dir).where(F.col("sponsor").isNotNull())
    starts = trials.groupBy(
        F.col("sponsor").alias("t_name"), F.substring("start", 1, 4).alias("t_year")
    ).agg(F.count(F.lit(1)).alias("trials_started"))
    penalties = _with_adjusted(clean_penalties(spark, tables_dir))
    per_year = penalties.groupBy(
        F.col("parent_company").alias("p_name"), F.col("penalty_year").alias("p_year")
    ).agg(*_penalty_totals())
    parents = penalties.select(F.col("parent_company").alias("__parent")).distinct()
    penalised_starts = starts.join(parents, starts["t_name"] == parents["__parent"], "left_semi")
    joined = per_year.join(
        penalised_starts,
        (per_year["p_name"] == penalised_starts["t_name"]) & (per_year["p_year"] == penalised_starts["t_year"]),
        "full",
    )
    return joined.select(
        F.coalesce("p_name", "t_name").alias("parent_company"),
        F.coalesce("p_year", "t_year").alias("year"),
        F.coalesce("num_penalties", F.lit(0)).cast("bigint").alias("num_penalties"),
        "total_adjusted",
        F.coalesce("trials_started", F.lit(0)).cast("bigint").alias("trials_started"),
    )


SPONSOR_PENALTY_TIMELINE_SQL = (
    "WITH " + TRIAL_CTES + ",\n" + PENALTIES_WITH_MONEY[len("WITH "):] + """,
starts AS (
  SELECT sponsor AS name, substr(start, 1, 4) AS year, count(*) AS trials_started
  FROM clean_trials WHERE sponsor IS NOT NULL
    AND sponsor IN (SELECT parent_company FROM clean_penalties)
  GROUP BY ALL
),
per_year AS (
  SELECT parent_company AS name, penalty_year AS year, count(*) AS num_penalties, sum(adjusted) AS total_adjusted
  FROM money GROUP BY ALL
)
SELECT coalesce(p.name, s.name) AS parent_company, coalesce(p.year, s.year) AS year,
       coalesce(p.num_penalties, 0) AS num_penalties, p.total_adjusted,
       coalesce(s.trials_started, 0) AS trials_started
FROM per_year p FULL OUTER JOIN starts s ON p.name = s.name AND p.year = s.year"""
)


def repeat_offenders_of(penalties: DataFrame, least_years: int = 3) -> DataFrame:
    """Parent companies penalised in at least ``least_years`` distinct years of four digits."""
    year = F.when(F.col("penalty_year").rlike("^[0-9]{4}$") & (F.length("penalty_year") == 4), F.col("penalty_year"))
    rows = _with_adjusted(penalties).where("parent_company != ''").withColumn("__year", year)
    # One row per company and year first: a company with many penalties stays spread.
    per_year = rows.groupBy("parent_company", "__year").agg(*_penalty_totals())
    return (
        per_year.groupBy("parent_company")
        .agg(
            F.count("__year").alias("num_years"),
            F.min("__year").alias("first_year"),
            F.max("__year").alias("last_year"),
            F.sum("num_penalties").alias("num_penalties"),
            F.sum("total_adjusted").cast(MONEY_TYPE).alias("total_adjusted"),
        )
        .where(F.col("num_years") >= least_years)
    )


def penalty_repeat_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent companies penalised in three or more distinct years."""
    return repeat_offenders_of(clean_penalties(spark, tables_dir))


PENALTY_REPEAT_OFFENDERS_SQL = PENALTIES_WITH_MONEY + """
SELECT parent_company, count(DISTINCT year) AS num_years, min(year) AS first_year, max(year) AS last_year,
       count(*) AS num_penalties, sum(adjusted) AS total_adjusted
FROM (SELECT *, CASE WHEN regexp_full_match(penalty_year, '[0-9]{4}') THEN penalty_year END AS year FROM money)
WHERE parent_company <> '' GROUP BY parent_company HAVING count(DISTINCT year) >= 3"""
