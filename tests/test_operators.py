"""Relational, counting, numbering and graph operators against brute-force answers."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trialworks.operators.aggregates import all_rows, any_row, distinct_count, distinct_values, frequency, row_count, top_k
from trialworks.operators.graph import connected_components
from trialworks.operators.indexing import with_row_index
from trialworks.operators.filters import (
    filter_contains,
    filter_length,
    filter_min_width,
    filter_null,
    filter_prefix,
    locate_rows,
    preview,
    sort_rows,
)
from trialworks.operators.quality import (
    counts_as_rows,
    date_format_check,
    date_shape_profile,
    fill_audit,
    invalid_lengths,
    reconcile_counts,
    rows_with_blanks,
)
from trialworks.operators.relational import (
    anti_join_null_safe,
    filter_equals,
    not_in,
    subtract_rows,
    uncovered_rows,
    union_all,
)
from trialworks.operators.views import create_result_view, literal_table, query_views


def _col(df, c="x"):
    return sorted((r[c] for r in df.collect()), key=lambda v: (v is not None, v))


def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,), ("b",)], "x string")
    right = spark.createDataFrame([("a",), (None,)], "y string")
    empty = spark.createDataFrame([], "y string")
    only_null = spark.createDataFrame([(None,)], "y string")
    assert _col(not_in(left, "x", right, "y")) == ["b", "b"]
    # With the NULLs removed first, an all-NULL list is empty and everything passes.
    assert _col(not_in(left, "x", empty, "y")) == [None, "a", "b", "b"]
    assert _col(not_in(left, "x", only_null, "y")) == [None, "a", "b", "b"]


def test_anti_join_null_safe_keeps_other_duplicates(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,)], "x string")
    right = spark.createDataFrame([("a",), (None,)], "x string")
    assert _col(anti_join_null_safe(left, right, ["x"])) == ["b", "b"]
    assert _col(subtract_rows(left, right)) == ["b", "b"]
    assert _col(uncovered_rows(left, right)) == ["b"]
    assert _col(union_all(left, right)) == [None, None, "a", "a", "a", "b", "b"]


def test_counts_and_flags(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "k string, v int")
    assert sorted(frequency(df, "k").collect(), key=lambda r: str(r.k)) == sorted(
        [(None, 1), ("a", 1), ("b", 2)], key=lambda r: str(r[0])
    )
    assert [tuple(r) for r in top_k(frequency(df, "k").where(F.col("k").isNotNull()), 1, "frequency", "k").collect()] == [("b", 2)]
    flags = df.agg(all_rows(F.col("v") > 0).alias("all"), any_row(F.col("v") > 3).alias("any")).first()
    assert flags["all"] is True and flags["any"] is True
    none = df.where(F.lit(False)).agg(all_rows(F.col("v") > 0).alias("all"), any_row(F.col("v") > 0).alias("any")).first()
    assert none["all"] is True and none["any"] is False
    nulls = df.agg(all_rows(F.col("k") == "a").alias("all")).first()
    assert nulls["all"] is False
    rows = counts_as_rows(df, {("low",): F.col("v") < 2, ("never",): F.col("v") > 9}, ["label"])
    assert sorted(tuple(r) for r in rows.collect()) == [("low", 1), ("never", 0)]


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 2), ("d", 5), ("e", 1)], "k string, n long")
    assert [tuple(r) for r in top_k(df, 3, "n", "k").collect()] == [("d", 5), ("a", 2), ("b", 2)]


def test_quality_listings(spark):
    df = spark.createDataFrame([("a", ""), ("bb", None), ("ccc", "x")], "id string, f string")
    assert _col(rows_with_blanks(df, ["id", "f"]), "id") == ["a"]
    assert _col(invalid_lengths(df, "id", 2), "id") == ["a", "ccc"]


def test_views(spark):
    df = spark.createDataFrame([(1,), (2,)], "n int")
    assert create_result_view(df, "tw_view_test").count() == 2
    assert query_views(spark, "SELECT sum(n) AS s FROM numbers", numbers=df).first().s == 3


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.integers(0, 40)), max_size=60, unique=True),
       st.sampled_from([1, 3, 1 << 20]))
def test_row_index_is_gap_free_in_order(spark, rows, bucket):
    df = spark.createDataFrame(rows, "file string, line long")
    got = sorted((r.row_index, r.file, r.line) for r in with_row_index(df, ["file"], "line", bucket_size=bucket).collect())
    expected = [(i, f, n) for i, (f, n) in enumerate(sorted(rows))]
    assert got == expected


def _components(n, edges):
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for v in range(n):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    n = 60
    # A long chain plus random edges: labels must travel the whole chain.
    edges = [(i, i + 1) for i in range(0, 40)] + [(rng.randrange(n), rng.randrange(n)) for _ in range(25)]
    names = [f"n{v:03d}" for v in range(n)]
    nodes = spark.createDataFrame([(s,) for s in names], "node string")
    edge_df = spark.createDataFrame([(names[a], names[b]) for a, b in edges] + [("n000", "not-a-node")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes, edge_df).collect()}
    expected = {names[v]: names[c] for v, c in _components(n, edges).items()}
    assert got == expected


def test_connected_components_of_a_chain_take_few_jobs(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    context = spark.sparkContext
    context.setJobGroup("chain-components", "components of a chain")
    try:
        found = connected_components(spark.range(41).toDF("node"), edges)
        # Every job leaves its plan and tasks in the driver's memory.
        assert len(context.statusTracker().getJobIdsForGroup("chain-components")) <= 25
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        context.setLocalProperty("spark.job.description", None)
    assert {r.component for r in found.collect()} == {0}


def test_profiles_list_every_class(spark):
    df = spark.createDataFrame([("2020-01", None), ("2020-01-01", "x"), (None, "2020-1-01"), ("2020", "")], "s string, c string")
    shapes = {(r.column_name, r.shape): r.n for r in date_shape_profile(df, ["s", "c"]).collect()}
    assert len(shapes) == 8
    assert shapes[("s", "month")] == 1 and shapes[("s", "other")] == 1 and shapes[("c", "null")] == 1
    checks = {r.column_name: (r.n_day_shaped, r.n_invalid, r.n_null) for r in date_format_check(df, ["s", "c"]).collect()}
    assert checks == {"s": (1, 1, 1), "c": (0, 3, 1)}
    audit = {r.column_name: tuple(r)[1:] for r in fill_audit(df, ["c"], "None").collect()}
    assert audit == {"c": (1, 0, 1)}
    stages = reconcile_counts(df, {"all": F.lit(True), "no_s": F.col("s").isNull()}, loaded=df)
    assert sorted(tuple(r) for r in stages.collect()) == [("all", 4), ("loaded", 4), ("no_s", 1)]


def test_filters(spark):
    df = spark.createDataFrame([("abc", ["a", "b"]), ("abcd", ["a"]), (None, None)], "v string, f array<string>")
    assert _col(filter_length(df, "v", [3, 5]), "v") == ["abc"]
    assert _col(filter_min_width(df, "f", 2), "v") == ["abc"]
    assert _col(filter_null(df, "v"), "v") == [None]
    assert _col(filter_null(df, "v", is_null=False), "v") == ["abc", "abcd"]
    assert _col(filter_contains(df, "v", "cd"), "v") == ["abcd"]
    assert _col(filter_prefix(df, "v", "abc"), "v") == ["abc", "abcd"]
    assert [r.v for r in sort_rows(df.where(F.col("v").isNotNull()), F.col("v").desc()).collect()] == ["abcd", "abc"]
    assert [r.v for r in preview(df, 1, [F.col("v").asc_nulls_last()]).collect()] == ["abc"]


def test_locate_rows(spark):
    df = spark.createDataFrame([("f", 0, "H"), ("f", 1, "x"), ("f", 2, "H"), ("g", 0, "H")], "file string, line long, v string")
    found = locate_rows(df, F.col("v") == "H", ["file"], "line")
    assert sorted((r.file, r.line, r.row_index) for r in found.collect()) == [("f", 0, 0), ("f", 2, 2), ("g", 0, 3)]


def test_small_helpers(spark):
    df = literal_table(spark, [("a", 1), ("a", None), (None, 2), ("b", 2)], "k string, v int")
    assert row_count(df).first().n == 4
    assert distinct_count(df, "k", "n_k").first().n_k == 2
    assert _col(distinct_values(df, "k"), "k") == ["a", "b"]
    assert _col(filter_equals(df, {"k": "a", "v": None}), "k") == ["a"]
    assert _col(filter_equals(df, {"k": None}), "v") == [2]
    assert _col(filter_equals(df, {"k": "a"}, negate=True), "k") == ["b"]
