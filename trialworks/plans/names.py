"""Spellings of the same organisation across trial sponsors and penalised companies.

Nodes are the distinct sponsor names of the clean trials and the distinct non-blank
company and parent names of the clean penalties. Two names are linked when their
matching keys (see :mod:`trialworks.functions.names`) are equal and non-empty, and a
company is linked to its parent. A cluster is a connected component, named by its
smallest member. Names that share a key are linked to that key's smallest name only (a
star, not every pair), so a key with many spellings adds edges linearly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.names import name_key
from trialworks.operators.aggregates import frequency
from trialworks.operators.graph import connected_components
from trialworks.plans.penalties import clean_penalties
from trialworks.plans.trials import clean_trials
from trialworks.session import checkpoint_root


def name_clusters_of(trials: DataFrame, penalties: DataFrame) -> DataFrame:
    """``(name, cluster, cluster_size)`` for every sponsor, company and parent name."""
    sponsors = trials.select(F.col("sponsor").alias("node")).where(F.col("node").isNotNull())
    companies = penalties.select(F.col("company").alias("node"))
    parents = penalties.select(F.col("parent_company").alias("node"))
    nodes = sponsors.unionByName(companies).unionByName(parents).where(
        F.col("node").isNotNull() & (F.col("node") != "")
    ).distinct()
    # Cleaning and the name key run once: both the node list and the edges read this table.
    checkpoint_root(nodes.sparkSession)
    keyed_nodes = nodes.withColumn("key", name_key("node")).checkpoint()
    keyed = keyed_nodes.where(F.col("key") != "")
    reps = keyed.groupBy("key").agg(F.min("node").alias("rep"))
    key_edges = keyed.join(reps, "key").select(F.col("node").alias("src"), F.col("rep").alias("dst"))
    owner_edges = penalties.select(
        F.col("company").alias("src"), F.col("parent_company").alias("dst")
    ).distinct()
    components = connected_components(keyed_nodes.select("node"), key_edges.unionByName(owner_edges))
    sizes = components.groupBy(F.col("component").alias("__c")).agg(
        F.count(F.lit(1)).alias("cluster_size")
    )
    return components.join(sizes, components["component"] == sizes["__c"]).select(
        F.col("node").alias("name"), F.col("component").alias("cluster"), "cluster_size"
    )


def sponsor_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every organisation name with its cluster of equivalent spellings."""
    return name_clusters_of(clean_trials(spark, tables_dir), clean_penalties(spark, tables_dir))


def sponsor_parent_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial sponsors mapped to the penalised parent companies in their name cluster."""
    trials = clean_trials(spark, tables_dir)
    penalties = clean_penalties(spark, tables_dir)
    clusters = name_clusters_of(trials, penalties).select("name", "cluster")
    sponsor_counts = frequency(trials.where(F.col("sponsor").isNotNull()), "sponsor", name="num_trials")
    sponsors = sponsor_counts.join(clusters, sponsor_counts["sponsor"] == clusters["name"]).select(
        "sponsor", "num_trials", "cluster"
    )
    parents = (
        penalties.select("parent_company")
        .where(F.col("parent_company") != "")
        .distinct()
        .join(clusters, F.col("parent_company") == clusters["name"])
        .select("parent_company", F.col("cluster").alias("__pc"))
    )
    return sponsors.join(parents, sponsors["cluster"] == parents["__pc"]).select(
        "sponsor", "parent_company", "num_trials"
    )


def sponsor_name_cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name cluster: how many spellings it joins, and the trials and penalties behind them.

    Counts only (no member lists), so a very large cluster stays one small row. Trials and
    penalties are counted per name first and then summed per cluster.
    """
    trials = clean_trials(spark, tables_dir)
    penalties = clean_penalties(spark, tables_dir)
    clusters = name_clusters_of(trials, penalties)
    trial_counts = frequency(trials.where(F.col("sponsor").isNotNull()), "sponsor", name="__t")
    parent_counts = penalties.groupBy(F.col("parent_company").alias("__p")).agg(F.count(F.lit(1)).alias("__n"))
    per_name = clusters.join(trial_counts, clusters["name"] == trial_counts["sponsor"], "left").join(
        parent_counts, clusters["name"] == parent_counts["__p"], "left"
    )
    return per_name.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.count("__t").alias("n_sponsor_names"),
        F.count("__n").alias("n_parent_names"),
        F.coalesce(F.sum("__t"), F.lit(0)).cast("bigint").alias("num_trials"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("num_penalties"),
    )
