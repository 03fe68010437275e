"""Where trials name penalised companies: in titles, as sponsors and among collaborators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.text import strip_chars
from trialworks.operators.mentions import find_names
from trialworks.plans.penalties import PENALTY_CTES, clean_penalties
from trialworks.plans.trials import TRIAL_CTES, clean_trials

NAMING_COLUMNS = ["study_title", "sponsor", "collaborators"]


def company_mentions(trials: DataFrame, penalties: DataFrame) -> DataFrame:
    """Each clean trial row with each penalised parent company it names.

    Trials lost their commas and double quotes in cleaning, so the companies lose theirs here.
    """
    companies = penalties.select(F.trim(strip_chars("parent_company")).alias("company"))
    rows = trials.select("source_file", "line_no", "id", *NAMING_COLUMNS)
    return find_names(rows, NAMING_COLUMNS, companies).select(
        "source_file", "line_no", F.col("name").alias("company"), "id", "named_in"
    )


def penalised_company_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trial row that names a penalised company, with the columns that do."""
    return company_mentions(clean_trials(spark, tables_dir), clean_penalties(spark, tables_dir))


PENALISED_COMPANY_MENTIONS_SQL = "WITH " + TRIAL_CTES + ", " + PENALTY_CTES + """,
companies AS (
  SELECT DISTINCT trim(replace(replace(parent_company, ',', ''), '"', ''), ' ') AS company FROM clean_penalties
)
SELECT source_file, line_no, company, id, list_filter(
  [CASE WHEN contains(study_title, company) THEN 'study_title' END,
   CASE WHEN contains(sponsor, company) THEN 'sponsor' END,
   CASE WHEN contains(collaborators, company) THEN 'collaborators' END], lambda x: x IS NOT NULL) AS named_in
FROM clean_trials JOIN companies ON company <> '' AND
  (contains(study_title, company) OR contains(sponsor, company) OR contains(collaborators, company))"""
