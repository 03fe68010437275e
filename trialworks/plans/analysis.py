"""The whole analysis: both raw tables cleaned once, published for SQL, and reported on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialworks.operators.relational import union_all
from trialworks.operators.views import create_result_view
from trialworks.plans import jobs, trial_reports
from trialworks.session import scratch_path
from trialworks.sources.tables import PENALTY_LINES, TRIAL_LINES, read_table


def five_reports(trials: DataFrame, penalties: DataFrame, year: int = 2023) -> DataFrame:
    """``(report, position, item, n)``: the rows of the five registry reports in their order.

    ``item`` is the type, condition, sponsor or month that ``n`` belongs to. Months come in
    calendar order, all else by count. Registers the view ``completions_per_month``.
    """
    months = trial_reports.completions_per_month_of(trials, year)
    reports = {
        "study_count": trial_reports.study_count_of(trials).select(F.lit(None).cast("string"), "num_studies"),
        "study_type_frequency": trial_reports.study_type_frequency_of(trials),
        "top_conditions": trial_reports.top_conditions_of(trials),
        "top_non_pharma_sponsors": trial_reports.top_non_pharma_sponsors_of(trials, penalties),
        "completions_per_month": create_result_view(months, "completions_per_month"),
    }
    rows = [df.toDF("item", "n").withColumn("report", F.lit(name)) for name, df in reports.items()]
    by_count = F.when(F.col("report") != "completions_per_month", -F.col("n"))
    in_order = Window.partitionBy("report").orderBy(by_count, "item")
    return union_all(*rows).select("report", F.row_number().over(in_order).alias("position"), "item", "n")


def registry_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans and publishes trials and penalties, then answers the five questions from the views."""
    out_dir = scratch_path(spark, "registry")
    jobs.run_trial_cleaning(spark, read_table(spark, tables_dir, TRIAL_LINES), out_dir)
    jobs.run_penalty_cleaning(spark, read_table(spark, tables_dir, PENALTY_LINES), out_dir)
    return five_reports(spark.table("clean_trials"), spark.table("clean_penalties"))


_RANKED = "SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, {item} AS item, {n} AS n FROM ({sql})"

_PARTS = {
    "study_count": (trial_reports.STUDY_COUNT_SQL, "1", "CAST(NULL AS VARCHAR)", "num_studies"),
    "study_type_frequency": (trial_reports.STUDY_TYPE_FREQUENCY_SQL, "frequency DESC, type", "type", "frequency"),
    "top_conditions": (trial_reports.TOP_CONDITIONS_SQL, "frequency DESC, condition", "condition", "frequency"),
    "top_non_pharma_sponsors": (
        trial_reports.TOP_NON_PHARMA_SPONSORS_SQL,
        "num_clinical_trials DESC, sponsor",
        "sponsor",
        "num_clinical_trials",
    ),
    "completions_per_month": (trial_reports.COMPLETIONS_PER_MONTH_SQL, "month", "month", "num_completed_studies"),
}

REGISTRY_REPORTS_SQL = "\nUNION ALL\n".join(
    _RANKED.format(name=name, sql=sql, order=order, item=item, n=n) for name, (sql, order, item, n) in _PARTS.items()
)
