"""Spelling variants equal those found by comparing all words with each other."""

from __future__ import annotations

import random

import pytest

from trialworks.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_variants(words: dict[str, int], factor: int) -> dict[str, tuple]:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= factor * words[w] else None
    found = {}
    for w in words:
        root = w
        while form[root] is not None:
            root = form[root]
        found[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return found


@pytest.mark.parametrize("partners", [30, 2])
def test_variants_equal_comparing_all_words(spark, monkeypatch, partners):
    monkeypatch.setattr(spelling, "PARTNERS", partners)
    draw = random.Random(partners)
    words = {}
    for _ in range(700):
        # Few letters and a common beginning: many words share chunks, and letters repeat.
        middle = "".join(draw.choices("abé", k=draw.randint(1, 6)))
        words[draw.choice(["", "trial", "trials"]) + middle] = 10 ** draw.randint(0, 5)
    given = spark.createDataFrame([*words.items()], "word string, n long")
    found = {r[0]: tuple(r[1:]) for r in spelling.spelling_variants(given, factor=10).collect()}
    assert found == plain_variants(words, 10)


def test_word_counts(spark):
    long_text = "Übungen übungen " * 100_000
    rows = [(1, "Results, RESULTS results2results", 5), (1, None, 5), (None, "ÉTUDES études étuDES", 5), (2, "", 5), (3, long_text, 5)]
    given = spark.createDataFrame(rows, "doc_id long, text string, n int")
    counts = {r.word: r.n for r in spelling.word_counts(given, least_length=6, least_count=2).collect()}
    assert counts == {"results": 4, "études": 2, "Übungen": 100_000, "übungen": 100_000}


def test_repeated_null_or_no_words(spark):
    rows = [("abcdefg", 1), ("abcdefg", 2), (None, 9), ("abcdefgh", 30)]
    given = spark.createDataFrame(rows, "word string, n long")
    assert sorted(map(tuple, spelling.spelling_variants(given).collect())) == [
        ("abcdefg", "abcdefgh", "abcdefgh", 3, 1, 30),
        ("abcdefgh", None, "abcdefgh", 30, 1, None),
    ]
    assert spelling.spelling_variants(given.limit(0)).collect() == []
