"""Approximate counts with bounded error, in one pass and small, mergeable state.

Each estimate is a sketch aggregate: every task builds a small summary of its rows and
only the summaries are shuffled and merged, so memory does not grow with the data.

* distinct studies overall: HyperLogLog++ (``approx_count_distinct``), relative standard
  deviation 0.5% (2^16 registers, so a 2% bound is over four standard errors); its
  registers merge by maximum, so the estimate does not depend on partitioning;
* distinct studies per sponsor: the DataSketches HLL sketch (``hll_sketch_agg``, 2^14
  registers, about 0.8% standard error, so a 5% bound is six standard errors). It starts
  as an exact list and grows into registers only for large groups, so thousands of small
  sponsor groups stay small, where HyperLogLog++ would hold full registers per group;
* frequent conditions: a frequent-items sketch (``approx_top_k``) tracking up to 10,000
  items, whose count error is at most 3.5 / 10,000 of the number of items;
* enrollment quantiles: the Greenwald-Khanna summary of ``percentile_approx`` with
  accuracy 10,000, i.e. rank error at most n / 10,000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.text import split_list
from trialworks.plans.trials import clean_trials, typed_trials

DISTINCT_RSD = 0.005
SPONSOR_SKETCH_LG_K = 14
TOP_K_TRACKED = 10_000
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.25, 0.5, 0.75, 0.9]


def approx_study_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct non-NULL study ids."""
    trials = clean_trials(spark, tables_dir)
    return trials.agg(F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("approx_num_studies"))


def approx_sponsor_distinct_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct study ids per non-NULL sponsor."""
    trials = clean_trials(spark, tables_dir).where(F.col("sponsor").isNotNull())
    return trials.groupBy("sponsor").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", SPONSOR_SKETCH_LG_K)).cast("double").alias("approx_num_studies")
    )


def approx_top_conditions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent condition items by a frequent-items sketch, with estimated counts."""
    trials = clean_trials(spark, tables_dir)
    items = trials.where(F.col("conditions").isNotNull()).select(
        F.explode(split_list("conditions")).alias("condition")
    )
    top = items.agg(F.expr(f"approx_top_k(condition, {int(k)}, {TOP_K_TRACKED})").alias("top"))
    rows = top.select(F.inline("top")).select(
        F.col("item").alias("condition"), F.col("count").cast("double").alias("approx_frequency")
    )
    return rows.orderBy(F.col("approx_frequency").desc(), F.col("condition").asc())


def approx_enrollment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated enrollment quartiles and 90th percentile per study type (NULL type its own group)."""
    trials = typed_trials(spark, tables_dir).where(F.col("enrollment").isNotNull())
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_type = trials.groupBy("type").agg(
        F.percentile_approx("enrollment", qs, QUANTILE_ACCURACY).alias("__v")
    )
    pairs = F.arrays_zip(qs.alias("quantile"), F.col("__v").alias("value"))
    return per_type.select("type", F.inline(pairs)).select("type", "quantile", "value")
