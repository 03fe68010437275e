"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from trialworks.plans.approximate import (
    approx_enrollment_quantiles,
    approx_sponsor_distinct_studies,
    approx_study_count,
    approx_top_conditions,
)
from trialworks.plans.trial_reports import condition_frequency_of
from trialworks.plans.trials import clean_trials, typed_trials


def test_study_count_within_two_percent(spark, medium_dir):
    exact = clean_trials(spark, medium_dir).select("id").distinct().where(F.col("id").isNotNull()).count()
    estimate = approx_study_count(spark, medium_dir).first().approx_num_studies
    assert abs(estimate - exact) <= 0.02 * exact
    # The same estimate whatever the partitioning.
    spread = clean_trials(spark, medium_dir).repartition(17).agg(
        F.approx_count_distinct("id", 0.005).cast("double").alias("e")
    ).first().e
    assert spread == estimate


def test_sponsor_distinct_studies_within_five_percent(spark, medium_dir):
    trials = clean_trials(spark, medium_dir).where(F.col("sponsor").isNotNull())
    exact = {r.sponsor: r.n for r in trials.groupBy("sponsor").agg(F.count_distinct("id").alias("n")).collect()}
    got = {r.sponsor: r.approx_num_studies for r in approx_sponsor_distinct_studies(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - n) <= 0.05 * n for s, n in exact.items())


def test_top_conditions_within_bounds(spark, medium_dir):
    exact = {r.condition: r.frequency for r in condition_frequency_of(clean_trials(spark, medium_dir)).collect()}
    n = sum(exact.values())
    fifth = sorted(exact.values(), reverse=True)[4]
    rows = approx_top_conditions(spark, medium_dir).collect()
    assert len(rows) == 5
    for r in rows:
        assert abs(r.approx_frequency - exact[r.condition]) <= 0.005 * n
        assert exact[r.condition] >= fifth - 0.01 * n


def test_enrollment_quantiles_rank_error(spark, medium_dir):
    typed = typed_trials(spark, medium_dir).where(F.col("enrollment").isNotNull())
    values = {}
    for r in typed.select("type", "enrollment").collect():
        values.setdefault(r.type, []).append(r.enrollment)
    for r in approx_enrollment_quantiles(spark, medium_dir).collect():
        vs = sorted(values[r.type])
        n = len(vs)
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.value]
        assert ranks, "the estimate must be a value of the group"
        assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)
