"""Reports over the clean trial table.

Every report starts from :func:`trialworks.plans.trials.clean_trials`, so each one reads
the raw registry lines, cleans them in one projection and then aggregates. Counts are of
rows (a study exported twice counts twice) unless a report says distinct studies.
Aggregations are partial-then-final, so the sponsor that holds a tenth of all rows is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialworks.functions.text import explode_list, split_list, strip_chars, year_month
from trialworks.operators.aggregates import distinct_count, frequency, top_k
from trialworks.operators.filters import filter_prefix
from trialworks.operators.views import create_result_view
from trialworks.plans.penalties import PENALTY_CTES, clean_penalties
from trialworks.plans.trials import TRIAL_CTES, clean_trials, typed_trials


# --- the registry questions -------------------------------------------------------------


def study_count_of(trials: DataFrame) -> DataFrame:
    """One row: the number of distinct non-NULL study ids (exact, case-sensitive)."""
    return distinct_count(trials, "id", "num_studies")


def study_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct studies in the registry export, published as the view ``study_count``."""
    return create_result_view(study_count_of(clean_trials(spark, tables_dir)), "study_count")


def study_type_frequency_of(trials: DataFrame) -> DataFrame:
    """Rows per non-NULL study type, most frequent first, then type ascending."""
    counts = frequency(trials.where(F.col("type").isNotNull()), "type")
    return counts.orderBy(F.col("frequency").desc(), F.col("type").asc())


def study_type_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every study type with its number of trial rows, most frequent first."""
    return study_type_frequency_of(clean_trials(spark, tables_dir))


def condition_items_of(trials: DataFrame) -> DataFrame:
    """One row per item of each condition list, with its 0-based position; no trimming."""
    return trials.where(F.col("conditions").isNotNull()).select(
        "source_file",
        "line_no",
        F.posexplode(split_list("conditions")).alias("position", "condition"),
    )


def condition_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial condition lists exploded into one row per condition item."""
    return condition_items_of(clean_trials(spark, tables_dir))


def condition_frequency_of(trials: DataFrame) -> DataFrame:
    """Occurrences of every condition item, '' included."""
    items = trials.select(explode_list("conditions", name="condition"))
    return frequency(items, "condition")


def top_conditions_of(trials: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent condition items, ties by condition ascending."""
    return top_k(condition_frequency_of(trials), k, "frequency", "condition")


def top_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent conditions across all condition lists."""
    return top_conditions_of(clean_trials(spark, tables_dir))


def parent_companies_of(penalties: DataFrame) -> DataFrame:
    """Distinct parent companies of the penalty register ('' included), the pharma set."""
    return penalties.select("parent_company").where(F.col("parent_company").isNotNull()).distinct()


def pharma_parent_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct parent companies treated as pharmaceutical companies."""
    return parent_companies_of(clean_penalties(spark, tables_dir))


def non_pharma_sponsor_counts_of(
    trials: DataFrame, penalties: DataFrame, normalize: bool = False
) -> DataFrame:
    """Rows per non-NULL sponsor that equals no penalised parent company.

    The sponsor counts are aggregated first (one row per sponsor), and only then
    anti-joined with the de-duplicated parent names, so the hot sponsor never meets the
    join and the join sees one row per name on each side. With ``normalize`` the parent
    names lose their commas and double quotes, as sponsors did in cleaning.
    """
    counts = frequency(
        trials.where(F.col("sponsor").isNotNull()), "sponsor", name="num_clinical_trials"
    )
    parents = penalties.select(
        (strip_chars("parent_company") if normalize else F.col("parent_company")).alias("parent")
    ).where(F.col("parent").isNotNull()).distinct()
    return counts.join(parents, counts["sponsor"] == parents["parent"], "left_anti")


def non_pharma_sponsor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial counts of every sponsor that is not a penalised parent company."""
    return non_pharma_sponsor_counts_of(
        clean_trials(spark, tables_dir), clean_penalties(spark, tables_dir)
    )


def top_non_pharma_sponsors_of(
    trials: DataFrame, penalties: DataFrame, k: int = 10, normalize: bool = False
) -> DataFrame:
    """The ``k`` sponsors with most trials among non-pharmaceutical sponsors."""
    counts = non_pharma_sponsor_counts_of(trials, penalties, normalize)
    return top_k(counts, k, "num_clinical_trials", "sponsor")


def top_non_pharma_sponsors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sponsors with most trials that are not parent companies in the penalty register."""
    return top_non_pharma_sponsors_of(
        clean_trials(spark, tables_dir), clean_penalties(spark, tables_dir)
    )


def top_non_pharma_sponsors_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As top_non_pharma_sponsors, with parent names cleaned like sponsors before matching."""
    return top_non_pharma_sponsors_of(
        clean_trials(spark, tables_dir), clean_penalties(spark, tables_dir), normalize=True
    )


def parents_unmatched_by_comma_of(trials: DataFrame, penalties: DataFrame) -> DataFrame:
    """Parent companies that miss every sponsor as written but match one without commas/quotes."""
    sponsor_counts = frequency(
        trials.where(F.col("sponsor").isNotNull()), "sponsor", name="num_clinical_trials"
    )
    parents = parent_companies_of(penalties)
    unmatched = parents.join(
        sponsor_counts, parents["parent_company"] == sponsor_counts["sponsor"], "left_anti"
    )
    stripped = unmatched.select("parent_company", strip_chars("parent_company").alias("stripped"))
    return stripped.join(
        sponsor_counts, stripped["stripped"] == sponsor_counts["sponsor"], "inner"
    ).select("parent_company", "sponsor", "num_clinical_trials")


def parents_unmatched_by_comma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalised parents that escape the sponsor match only because sponsors lost their commas."""
    return parents_unmatched_by_comma_of(
        clean_trials(spark, tables_dir), clean_penalties(spark, tables_dir)
    )


def completions_per_month_of(
    trials: DataFrame, year: int = 2023, status: str | None = None
) -> DataFrame:
    """Rows per completion month of one year (by text prefix), in month order."""
    rows = filter_prefix(trials, "completion", f"{year:04d}-")
    if status is not None:
        rows = rows.where(F.col("status") == status)
    counts = frequency(rows, year_month("completion").alias("month"), name="num_completed_studies")
    return counts.orderBy("month")


def completions_per_month(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Trial rows per completion month of 2023, published as the view ``completions_per_month``."""
    result = completions_per_month_of(clean_trials(spark, tables_dir), year)
    return create_result_view(result, "completions_per_month")


def completed_status_per_month(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """As completions_per_month, counting only rows whose status is exactly COMPLETED."""
    return completions_per_month_of(clean_trials(spark, tables_dir), year, status="COMPLETED")


# --- further trial profiles ---------------------------------------------------------------


def completions_per_month_by_type_of(trials: DataFrame, year: int = 2023) -> DataFrame:
    rows = trials.where(F.col("completion").startswith(f"{year:04d}-"))
    return frequency(rows, year_month("completion").alias("month"), "type", name="n")


def completions_per_month_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2023 completions per month and study type (NULL type its own group)."""
    return completions_per_month_by_type_of(clean_trials(spark, tables_dir))


def completions_by_month_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial rows per completion month over all years, in month order."""
    trials = clean_trials(spark, tables_dir)
    rows = trials.where(F.col("completion").isNotNull())
    return frequency(rows, year_month("completion").alias("month"), name="n").orderBy("month")


def conditions_by_start_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition items per study start year (the first four characters of start)."""
    trials = clean_trials(spark, tables_dir)
    items = trials.where(F.col("conditions").isNotNull()).select(
        F.explode(split_list("conditions")).alias("condition"),
        F.substring("start", 1, 4).alias("start_year"),
    )
    return frequency(items, "condition", "start_year", name="n")


def sponsor_trial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct study ids per non-NULL sponsor."""
    trials = clean_trials(spark, tables_dir).where(F.col("sponsor").isNotNull())
    return trials.groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("num_trials"), F.count_distinct("id").alias("num_studies")
    )


def status_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per status text (NULL one row), most frequent first, then status with NULL last."""
    counts = frequency(clean_trials(spark, tables_dir), "status")
    return counts.orderBy(F.col("frequency").desc(), F.col("status").asc_nulls_last())


def funder_type_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per funder type, NULL forming its own row."""
    return frequency(clean_trials(spark, tables_dir), "funder_type")


def status_by_funder_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (funder type, status) pair that occurs."""
    return frequency(clean_trials(spark, tables_dir), "funder_type", "status", name="n")


def sponsor_completion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sponsor: trials, completed, terminated and withdrawn counts and the completion rate."""
    trials = clean_trials(spark, tables_dir).where(F.col("sponsor").isNotNull())
    return trials.groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("num_trials"),
        F.count_if(F.col("status") == "COMPLETED").alias("n_completed"),
        F.count_if(F.col("status") == "TERMINATED").alias("n_terminated"),
        F.count_if(F.col("status") == "WITHDRAWN").alias("n_withdrawn"),
    ).withColumn("completion_rate", F.col("n_completed") / F.col("num_trials"))


def top_collaborators(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten organisations most often named as collaborators."""
    trials = clean_trials(spark, tables_dir)
    items = trials.select(explode_list("collaborators", name="collaborator")).where(
        F.col("collaborator") != ""
    )
    return top_k(frequency(items, "collaborator"), k, "frequency", "collaborator")


def intervention_type_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervention items and trials per intervention type (text before the first ':')."""
    trials = clean_trials(spark, tables_dir)
    items = F.filter(split_list("interventions"), lambda item: item != "")
    types = F.transform(items, lambda item: F.when(F.instr(item, ":") > 0, F.substring_index(item, ":", 1)))
    # Items are counted inside their row, so only counts per type are shuffled.
    per_row = trials.select(types.alias("types")).select(
        "types", F.explode(F.array_distinct("types")).alias("intervention_type")
    )
    same_type = F.filter("types", lambda t: t.eqNullSafe(F.col("intervention_type")))
    return per_row.groupBy("intervention_type").agg(
        F.sum(F.size(same_type)).alias("n_items"), F.count(F.lit(1)).alias("n_trials")
    )


def design_attribute_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study design ``attribute: value`` pairs counted across clean trials."""
    trials = clean_trials(spark, tables_dir)
    items = trials.select(explode_list("study_design")).where(F.instr("item", ":") > 0)
    pairs = items.select(
        F.trim(F.substring_index("item", ":", 1)).alias("attribute"),
        F.trim(F.expr("substring(item, instr(item, ':') + 1)")).alias("value"),
    )
    return frequency(pairs, "attribute", "value", name="n")


def enrollment_by_sponsor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned enrollment per sponsor: trials, trials with enrollment, sum and mean."""
    trials = typed_trials(spark, tables_dir).where(F.col("sponsor").isNotNull())
    return trials.groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("num_trials"),
        F.count("enrollment").alias("n_enrollment"),
        F.sum("enrollment").alias("total_enrollment"),
        F.avg("enrollment").alias("avg_enrollment"),
    )


def study_duration_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned duration in days (completion minus start) per study type: n, mean, median, min, max.

    The exact median keeps one count per distinct day value in each group, which is
    bounded by the span of calendar dates rather than by the number of rows.
    """
    trials = typed_trials(spark, tables_dir)
    days = trials.where(F.col("start").isNotNull() & F.col("completion").isNotNull()).select(
        "type", F.datediff("completion", "start").alias("days")
    )
    return days.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("days").alias("mean_days"),
        F.median("days").cast("double").alias("median_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )


def sponsor_status_mix_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sponsor and start year, the trials in each status and their share of that year.

    Counted per (sponsor, year, status) with a partial aggregate first; the share is a
    window over (sponsor, year), which holds one row per status, so even the sponsor with
    a tenth of all trials gives small window partitions.
    """
    trials = clean_trials(spark, tables_dir).where(F.col("sponsor").isNotNull())
    counts = frequency(
        trials, "sponsor", F.substring("start", 1, 4).alias("start_year"), "status", name="n"
    )
    per_year = Window.partitionBy("sponsor", "start_year")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_year))


# --- DuckDB SQL over the raw tables, stating what each report returns ---------------------

_T = "WITH " + TRIAL_CTES
_TP = "WITH " + TRIAL_CTES + ",\n" + PENALTY_CTES

STUDY_COUNT_SQL = _T + "SELECT count(DISTINCT id) AS num_studies FROM clean_trials"

STUDY_TYPE_FREQUENCY_SQL = _T + """
SELECT type, count(*) AS frequency FROM clean_trials WHERE type IS NOT NULL
GROUP BY type ORDER BY frequency DESC, type"""

_CONDITION_COUNTS = """
condition_counts AS (
  SELECT condition, count(*) AS frequency
  FROM (SELECT unnest(string_split(conditions, '|')) AS condition
        FROM clean_trials WHERE conditions IS NOT NULL)
  GROUP BY condition
)"""

TOP_CONDITIONS_SQL = _T + "," + _CONDITION_COUNTS + """
SELECT condition, frequency FROM condition_counts ORDER BY frequency DESC, condition LIMIT 5"""

PHARMA_PARENT_COMPANIES_SQL = (
    "WITH " + PENALTY_CTES + "SELECT DISTINCT parent_company FROM clean_penalties"
)

NON_PHARMA_SPONSOR_COUNTS_SQL = _TP + """
SELECT sponsor, count(*) AS num_clinical_trials FROM clean_trials
WHERE sponsor IS NOT NULL
  AND sponsor NOT IN (SELECT parent_company FROM clean_penalties WHERE parent_company IS NOT NULL)
GROUP BY sponsor"""

TOP_NON_PHARMA_SPONSORS_SQL = (
    NON_PHARMA_SPONSOR_COUNTS_SQL + "\nORDER BY num_clinical_trials DESC, sponsor LIMIT 10"
)

TOP_NON_PHARMA_SPONSORS_NORMALIZED_SQL = _TP + """
SELECT sponsor, count(*) AS num_clinical_trials FROM clean_trials
WHERE sponsor IS NOT NULL
  AND sponsor NOT IN (SELECT replace(replace(parent_company, ',', ''), '"', '') FROM clean_penalties
                      WHERE parent_company IS NOT NULL)
GROUP BY sponsor ORDER BY num_clinical_trials DESC, sponsor LIMIT 10"""

PARENTS_UNMATCHED_BY_COMMA_SQL = _TP + """,
sponsor_counts AS (
  SELECT sponsor, count(*) AS num_clinical_trials FROM clean_trials
  WHERE sponsor IS NOT NULL GROUP BY sponsor
)
SELECT p.parent_company, s.sponsor, s.num_clinical_trials
FROM (SELECT DISTINCT parent_company FROM clean_penalties) p
JOIN sponsor_counts s ON s.sponsor = replace(replace(p.parent_company, ',', ''), '"', '')
WHERE p.parent_company NOT IN (SELECT sponsor FROM sponsor_counts)"""

COMPLETIONS_PER_MONTH_SQL = _T + """
SELECT substr(completion, 1, 7) AS month, count(*) AS num_completed_studies
FROM clean_trials WHERE starts_with(completion, '2023-')
GROUP BY month ORDER BY month"""

COMPLETED_STATUS_PER_MONTH_SQL = _T + """
SELECT substr(completion, 1, 7) AS month, count(*) AS num_completed_studies
FROM clean_trials WHERE starts_with(completion, '2023-') AND status = 'COMPLETED'
GROUP BY month ORDER BY month"""

COMPLETIONS_PER_MONTH_BY_TYPE_SQL = _T + """
SELECT substr(completion, 1, 7) AS month, type, count(*) AS n
FROM clean_trials WHERE starts_with(completion, '2023-') GROUP BY month, type"""

COMPLETIONS_BY_MONTH_ALL_YEARS_SQL = _T + """
SELECT substr(completion, 1, 7) AS month, count(*) AS n
FROM clean_trials WHERE completion IS NOT NULL GROUP BY month ORDER BY month"""

CONDITION_ITEMS_SQL = _T + """
SELECT source_file, line_no, CAST(i - 1 AS INTEGER) AS position, l[i] AS condition
FROM (SELECT source_file, line_no, string_split(conditions, '|') AS l
      FROM clean_trials WHERE conditions IS NOT NULL),
     LATERAL (SELECT unnest(range(1, len(l) + 1)) AS i)"""

CONDITIONS_BY_START_YEAR_SQL = _T + """
SELECT condition, start_year, count(*) AS n
FROM (SELECT unnest(string_split(conditions, '|')) AS condition, substr(start, 1, 4) AS start_year
      FROM clean_trials WHERE conditions IS NOT NULL)
GROUP BY condition, start_year"""

SPONSOR_TRIAL_COUNTS_SQL = _T + """
SELECT sponsor, count(*) AS num_trials, count(DISTINCT id) AS num_studies
FROM clean_trials WHERE sponsor IS NOT NULL GROUP BY sponsor"""

STATUS_FREQUENCY_SQL = _T + """
SELECT status, count(*) AS frequency FROM clean_trials GROUP BY status
ORDER BY frequency DESC, status ASC NULLS LAST"""

FUNDER_TYPE_FREQUENCY_SQL = _T + """
SELECT funder_type, count(*) AS frequency FROM clean_trials GROUP BY funder_type"""

STATUS_BY_FUNDER_TYPE_SQL = _T + """
SELECT funder_type, status, count(*) AS n FROM clean_trials GROUP BY funder_type, status"""

SPONSOR_COMPLETION_RATES_SQL = _T + """
SELECT sponsor, count(*) AS num_trials,
       count_if(status = 'COMPLETED') AS n_completed,
       count_if(status = 'TERMINATED') AS n_terminated,
       count_if(status = 'WITHDRAWN') AS n_withdrawn,
       count_if(status = 'COMPLETED') / count(*) AS completion_rate
FROM clean_trials WHERE sponsor IS NOT NULL GROUP BY sponsor"""

TOP_COLLABORATORS_SQL = _T + """
SELECT collaborator, count(*) AS frequency
FROM (SELECT unnest(string_split(collaborators, '|')) AS collaborator
      FROM clean_trials WHERE collaborators IS NOT NULL)
WHERE collaborator <> ''
GROUP BY collaborator ORDER BY frequency DESC, collaborator LIMIT 10"""

INTERVENTION_TYPE_FREQUENCY_SQL = _T + """
SELECT intervention_type, count(*) AS n_items,
       count(DISTINCT (source_file, line_no)) AS n_trials
FROM (SELECT source_file, line_no,
             CASE WHEN strpos(item, ':') > 0 THEN split_part(item, ':', 1) END AS intervention_type
      FROM (SELECT source_file, line_no, unnest(string_split(interventions, '|')) AS item
            FROM clean_trials WHERE interventions IS NOT NULL)
      WHERE item <> '')
GROUP BY intervention_type"""

DESIGN_ATTRIBUTE_FREQUENCY_SQL = _T + """
SELECT trim(split_part(item, ':', 1), ' ') AS attribute,
       trim(substr(item, strpos(item, ':') + 1), ' ') AS value, count(*) AS n
FROM (SELECT unnest(string_split(study_design, '|')) AS item
      FROM clean_trials WHERE study_design IS NOT NULL)
WHERE strpos(item, ':') > 0
GROUP BY attribute, value"""

_TYPED = """,
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(enrollment, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(enrollment AS DOUBLE) END AS enrollment_value,
    CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND start NOT LIKE '0000%'
         THEN CAST(try_strptime(start, '%Y-%m-%d') AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(completion, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND completion NOT LIKE '0000%'
         THEN CAST(try_strptime(completion, '%Y-%m-%d') AS DATE) END AS completion_date
  FROM clean_trials
)"""

ENROLLMENT_BY_SPONSOR_SQL = _T + _TYPED + """
SELECT sponsor, count(*) AS num_trials, count(enrollment_value) AS n_enrollment,
       sum(enrollment_value) AS total_enrollment, avg(enrollment_value) AS avg_enrollment
FROM typed WHERE sponsor IS NOT NULL GROUP BY sponsor"""

STUDY_DURATION_BY_TYPE_SQL = _T + _TYPED + """
SELECT type, count(*) AS n, avg(days) AS mean_days,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days
FROM (SELECT type, CAST(completion_date - start_date AS BIGINT) AS days FROM typed
      WHERE start_date IS NOT NULL AND completion_date IS NOT NULL)
GROUP BY type"""

SPONSOR_STATUS_MIX_BY_YEAR_SQL = _T + """
SELECT sponsor, start_year, status, n, n / sum(n) OVER (PARTITION BY sponsor, start_year) AS share
FROM (SELECT sponsor, substr(start, 1, 4) AS start_year, status, count(*) AS n
      FROM clean_trials WHERE sponsor IS NOT NULL GROUP BY ALL)"""
