"""Near-duplicate groups against all pairs of small tables."""

from __future__ import annotations

import itertools
import random

import numpy as np

from trialworks.llm.embedding_duplicates import near_duplicate_vectors
from trialworks.llm.near_duplicates import near_duplicates, shared_counts

DOCUMENTS = "doc_id long, text string, node string"


def shingles(text: str | None) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def groups(ids, linked) -> dict:
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def texts_with_copies() -> list[tuple]:
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        original = draw.choices(words, k=draw.randint(5, 120))
        for _ in range(draw.randint(1, 8)):
            copy = list(original)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy))
    odd = [None, "", " \n\t ", "one", "ONE", "one two", "two one", "a b c d", "A b\nc  d"]
    return [(i, t, "x") for i, t in enumerate(rows + odd)]


def test_groups_equal_those_of_all_pairs(spark):
    rows = texts_with_copies()
    sets = {i: shingles(t) for i, t, _ in rows}
    linked = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = groups(sets, linked)
    found = near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.component_id == expected[row.doc_id]
        assert row.n_shingles == len(sets[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)


def test_links_among_texts_that_share_a_passage(spark):
    draw = random.Random(8)

    def words(n: int) -> list[str]:
        return [f"w{draw.randrange(10**6)}" for _ in range(n)]

    # All texts overlap by 0.79; i and i + 600 by 0.81 for the first eight.
    passage, more = words(240), [words(3) for _ in range(8)]
    rows = [(i, " ".join(passage + (more[i % 600] + words(29) if i % 600 < 8 else words(32))), "") for i in range(1200)]
    found = near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).where("not kept").collect()
    assert sorted((r.component_id, r.doc_id) for r in found) == [(i, i + 600) for i in range(8)]


def test_pairs_that_are_just_similar_enough(spark):
    draw, rows = random.Random(11), []
    for pair in range(400):
        words = [f"w{draw.randrange(10**6)}" for _ in range(203)]
        changed = list(words)
        # Each changed word takes four of 200 shingles: similarity 0.80 to 0.82.
        for place in draw.sample(range(4, 200, 8), 5):
            changed[place] = "other"
        sets = shingles(" ".join(words)), shingles(" ".join(changed))
        assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) <= 0.82
        rows += [(2 * pair, " ".join(words), ""), (2 * pair + 1, " ".join(changed), "")]
    assert near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).where("not kept").count() >= 396


def test_shared_counts_equal_those_of_sets():
    draw = np.random.default_rng(4)
    sets = [np.unique(draw.integers(0, 90, n) ** 2).astype(np.uint64) for n in draw.integers(0, 60, 70)]
    found = shared_counts(sets)
    for i, j in itertools.combinations(range(len(sets)), 2):
        assert found[i, j] == len(np.intersect1d(sets[i], sets[j]))


def test_repeated_rows_and_missing_ids(spark):
    text = "the same words stand here again"
    rows = [(3, text, ""), (3, text, ""), (2, text, ""), (None, text, ""), (None, None, "")]
    found = near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (2, 2, True), (3, 2, False), (3, 2, False),
    ]
    assert near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_vectors_equal_all_pairs(spark):
    random_rows = np.random.default_rng(3)
    rows = []
    for centre in random_rows.standard_normal((40, 24)):
        for _ in range(random_rows.integers(1, 9)):
            vector = centre * random_rows.uniform(0.5, 2) + random_rows.standard_normal(24) * 0.13
            rows.append((len(rows), vector.tolist(), int(random_rows.integers(0, 2))))
    rows.append((len(rows), rows[0][1], rows[0][2]))
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    expected = groups(range(len(rows)), np.argwhere(linked).tolist())
    # Vectors that link with nothing.
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0]]
    extra = [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    schema = "vec_id long, embedding array<double>, label int"
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + extra, schema)).collect()}
    assert len(found) == len(rows) + len(extra)
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum(), expected[i])
    for i, _, _ in extra:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
