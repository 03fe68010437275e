"""Name clusters and sponsor resolution against a plain Python union-find."""

from __future__ import annotations

from trialworks.functions.names import name_key_text
from trialworks.plans.names import sponsor_name_cluster_report, sponsor_name_clusters, sponsor_parent_resolution
from trialworks.plans.penalties import clean_penalties
from trialworks.plans.trials import clean_trials


def _expected(spark, tables_dir):
    trials = clean_trials(spark, tables_dir).select("sponsor").collect()
    pens = clean_penalties(spark, tables_dir).select("company", "parent_company").collect()
    nodes = {r.sponsor for r in trials if r.sponsor is not None}
    nodes |= {r.company for r in pens if r.company != ""} | {r.parent_company for r in pens if r.parent_company != ""}
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    def union(a, b):
        if a in parent and b in parent:
            parent[find(a)] = find(b)

    by_key = {}
    for n in nodes:
        k = name_key_text(n)
        if k:
            by_key.setdefault(k, []).append(n)
    for group in by_key.values():
        for n in group[1:]:
            union(group[0], n)
    for r in pens:
        union(r.company, r.parent_company)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in members.values() for n in g}, trials, pens


def test_clusters_match_union_find(spark, small_dir):
    expected, trials, pens = _expected(spark, small_dir)
    got = {r.name: (r.cluster, r.cluster_size) for r in sponsor_name_clusters(spark, small_dir).collect()}
    assert got == expected
    counts = {}
    for r in trials:
        if r.sponsor is not None:
            counts[r.sponsor] = counts.get(r.sponsor, 0) + 1
    parents = {r.parent_company for r in pens if r.parent_company != ""}
    want = sorted(
        (s, p, n) for s, n in counts.items() for p in parents if expected[s][0] == expected[p][0]
    )
    got_pairs = sorted(tuple(r) for r in sponsor_parent_resolution(spark, small_dir).collect())
    assert got_pairs == want


def test_cluster_report_sums_its_names(spark, small_dir):
    expected, trials, pens = _expected(spark, small_dir)
    trial_counts, penalty_counts = {}, {}
    for r in trials:
        if r.sponsor is not None:
            trial_counts[r.sponsor] = trial_counts.get(r.sponsor, 0) + 1
    for r in pens:
        penalty_counts[r.parent_company] = penalty_counts.get(r.parent_company, 0) + 1
    want = {}
    for name, (cluster, _) in expected.items():
        row = want.setdefault(cluster, [0, 0, 0, 0, 0])
        row[0] += 1
        row[1] += name in trial_counts
        row[2] += name in penalty_counts
        row[3] += trial_counts.get(name, 0)
        row[4] += penalty_counts.get(name, 0)
    got = {r.cluster: [r.n_names, r.n_sponsor_names, r.n_parent_names, r.num_trials, r.num_penalties]
           for r in sponsor_name_cluster_report(spark, small_dir).collect()}
    assert got == want
