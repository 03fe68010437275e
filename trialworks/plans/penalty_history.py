"""What was known of a company's penalties at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialworks.functions.dates import strict_iso_date
from trialworks.functions.numbers import MONEY_TYPE, parse_money
from trialworks.plans.penalties import clean_penalties
from trialworks.plans.penalty_reports import PENALTIES_WITH_MONEY
from trialworks.plans.registry_history import CURRENT_TRIALS_SQL, current_trials
from trialworks.schemas import ADJUSTED_AMOUNT


def record_at_start(trials: DataFrame, penalties: DataFrame) -> DataFrame:
    """For each study of a penalised company, the penalties it had before the study's start.

    Studies without a valid start date are left out. Penalties without one make a company a
    penalised one, but are never earlier than a start. Both sides are reduced to one row per
    company and day before they meet, so a company with very many studies or penalties brings
    no more rows than there are days.
    """
    studies = trials.select("id", "sponsor", strict_iso_date("start").alias("start")).where("start is not null")
    days = penalties.groupBy(F.col("parent_company").alias("sponsor"), strict_iso_date("penalty_date").alias("day")).agg(
        F.count("*").alias("n"), F.sum(parse_money(ADJUSTED_AMOUNT)).alias("adjusted")
    )
    # A sum over earlier days would take in rows without a day, as these are sorted first.
    days = days.select("sponsor", "day", *(F.when(F.col("day").isNotNull(), F.col(c)).alias(c) for c in ("n", "adjusted")))
    starts = studies.select("sponsor", F.col("start").alias("day")).distinct().withColumn("is_start", F.lit(True))
    company = Window.partitionBy("sponsor")
    earlier = company.orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    records = (
        days.withColumn("is_start", F.lit(False))
        .unionByName(starts, allowMissingColumns=True)
        .withColumn("penalised", F.bool_or(~F.col("is_start")).over(company))
        .withColumn("num_penalties", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("total_adjusted", F.sum("adjusted").over(earlier).cast(MONEY_TYPE))
        .withColumn("last_penalty", F.max(F.when(F.col("n").isNotNull(), F.col("day"))).over(earlier))
        .where("is_start and penalised")
        .select("sponsor", F.col("day").alias("start"), "num_penalties", "total_adjusted", "last_penalty")
    )
    return studies.join(records, ["sponsor", "start"]).select(
        "id",
        "sponsor",
        "start",
        "num_penalties",
        "total_adjusted",
        "last_penalty",
        F.date_diff("start", "last_penalty").alias("days_since"),
    )


def penalty_record_at_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The penalties that the sponsors of current studies already had when these started."""
    return record_at_start(current_trials(spark, tables_dir), clean_penalties(spark, tables_dir))


_DAY = "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({0} AS DATE) END"

PENALTY_RECORD_AT_START_SQL = PENALTIES_WITH_MONEY + f""",
studies AS (
  SELECT id, sponsor, {_DAY.format('"start"')} AS started FROM ({CURRENT_TRIALS_SQL})
  WHERE sponsor IN (SELECT parent_company FROM money)
),
dated AS (SELECT parent_company, adjusted, {_DAY.format("penalty_date")} AS day FROM money)
SELECT id, sponsor, started AS "start", count(day) AS num_penalties, sum(adjusted) AS total_adjusted,
       max(day) AS last_penalty, CAST(started - max(day) AS INTEGER) AS days_since
FROM studies LEFT JOIN dated ON parent_company = sponsor AND day < started
WHERE started IS NOT NULL GROUP BY id, sponsor, started"""
