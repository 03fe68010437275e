"""Groups spelling variants: words that one inserted, deleted or replaced letter tells apart.

All pairs of a vocabulary are out of reach, so words meet through parts they share. One word
gives two disjoint chunks, its halves; a single edit leaves one of them whole. The other word
gives the pieces of itself where such a chunk can lie: at the same place, or moved by one when
the lengths differ by one. Words that share a chunk are compared in full.

Many words can share a chunk, say a common first half. Where a word would meet more than
``PARTNERS`` others, both sides are cut again: the edit then lies in one half of the remaining
half, and all else is shared. Cutting goes on until the groups are small, so no word is left
out, no group is compared all against all, and comparisons grow with the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.llm.tables import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 7
LEAST_COUNT = 2
FORM_FACTOR = 10

PARTNERS = 30
WORDS_AT_ONCE = 200_000

_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def lower_ascii(word: str) -> str:
    """A-Z in lower case; other letters stay."""
    return word.lower() if word.isascii() else word.translate(_LOWER)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = re.compile(LETTERS)

    def emptied(counts: Counter) -> pa.RecordBatch:
        lowered: Counter = Counter()
        for run, n in counts.items():
            lowered[lower_ascii(run)] += n
        counts.clear()
        return pa.RecordBatch.from_pydict(
            {"word": pa.array(list(lowered), pa.string()), "n": pa.array(list(lowered.values()), pa.int64())}
        )

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(runs.findall(text.as_py() or ""))
            if len(counts) > WORDS_AT_ONCE:
                yield emptied(counts)
    yield emptied(counts)


def word_counts(
    documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT
) -> DataFrame:
    """``(word, n)``: how often each word occurs in ``text``; short and rare words are left out."""
    parts = documents.select(F.col("text").cast("string")).mapInArrow(_counted, "word string, n long")
    return (
        parts.where(F.length("word") >= least_length)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least_count)
    )


def _halved(side: DataFrame) -> DataFrame:
    """Each row twice: the edit lies in the first or in the second half of ``low`` to ``high``.

    ``key`` stands for everything outside that half, with its place.
    """
    middle = F.expr("low + (high - low) div 2")
    halves = F.array(
        F.struct(F.col("low").alias("low"), middle.alias("high")),
        F.struct(middle.alias("low"), F.col("high").alias("high")),
    )
    cut = side.drop("key").withColumn("half", F.explode(halves)).withColumns(
        {"low": F.col("half.low"), "high": F.col("half.high")}
    )
    before = F.substring("word", F.lit(1), F.col("low"))
    after = F.substring("word", F.col("high") + F.col("moved") + 1, F.length("word"))
    return cut.drop("half").withColumn("key", F.xxhash64("length", "low", "high", before, after))


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all words ``(word, n)`` that differ by exactly one edit.

    Both directions are returned. Words are distinct and not null. Of two words, the longer one
    looks for the chunks of the other.
    """
    whole = {"low": F.lit(0), "high": F.col("length"), "key": F.lit(0).cast("long")}
    chunks = words.select("word", "n", F.length("word").alias("length"), F.lit(0).alias("moved")).withColumns(whole)
    places = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("moved"))
    places = places.withColumn("length", F.length("word") - F.col("moved")).withColumns(whole)

    found = None
    while True:
        chunks = saved(_halved(chunks), "spelling-chunks")
        places = saved(_halved(places), "spelling-places")
        width = (F.col("high") - F.col("low")).alias("width")
        sizes = (
            chunks.select("key", width, F.lit(1).alias("chunk"), F.lit(0).alias("place"))
            .unionByName(places.select("key", width, F.lit(0).alias("chunk"), F.lit(1).alias("place")))
            .groupBy("key")
            .agg(F.sum("chunk").alias("n_chunks"), F.sum("place").alias("n_places"), F.max("width").alias("width"))
            .where("n_chunks > 0 and n_places > 0")
        )
        crowded = (F.least("n_chunks", "n_places") > PARTNERS) & (F.col("width") > 1)
        sizes = saved(sizes.select("key", crowded.alias("crowded")), "spelling-sizes")

        small = sizes.where(~F.col("crowded")).select("key")
        met = (
            places.select("key", "word", "n", "moved")
            .join(small, "key")
            .join(chunks.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")), "key")
            .where(((F.col("moved") == 1) | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
            .select("word", "n", "near", "near_n")
        )
        found = met if found is None else found.unionByName(met)
        large = sizes.where("crowded").select("key")
        if large.isEmpty():
            break
        chunks = chunks.join(large, "key")
        places = places.join(large, "key")
    # A pair can share both chunks, as in 'aab' and 'aaab'.
    both_ways = F.inline(
        F.array(
            F.struct(F.col("word").alias("word"), F.col("near").alias("near"), F.col("near_n").alias("near_n")),
            F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
        )
    )
    return found.distinct().select(both_ways)


def with_roots(forms: DataFrame) -> DataFrame:
    """Adds ``root``: where following ``form`` from word to word ends; the word itself without one.

    Forms never lead back to a word. Each step doubles the distance that is covered.
    """
    links = saved(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling-links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        stepped = saved(
            links.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"),
            "spelling-links",
        )
        links = stepped.drop("beyond")
        if stepped.where("beyond is not null").isEmpty():
            break
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``(word, n)``.

    ``form`` is the most frequent word that one edit away, the first in code-point order of
    equally frequent ones, provided it is ``factor`` times as frequent as the word; else null.
    ``root`` follows forms to the last. Rows of one word are added up; null words are left out;
    an empty table gives an empty one.
    """
    words = words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = saved(words, "spelling-words")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= factor * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n"),
    )
    return with_roots(saved(forms, "spelling-forms")).select("word", "form", "root", "n", "n_near", "form_n")
