"""Fingerprints of documents from closed syncmers of their words.

Every run of ``K`` words is looked at by itself: it is an anchor when the smallest hash of
its words lies at its first or last word. Which runs are anchors depends on nothing outside
them, so an edit moves only the anchors that touch it, and text shared by two documents
gives the same anchors wherever it stands. All anchors are kept with their places, so that
shared passages of any length can be found and aligned. The fingerprint is the set of their
hashes, and texts are compared by these sets.

Built from DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 4


def with_anchors(df: DataFrame, text: str, into: str) -> DataFrame:
    """Adds ``into``: the anchors of column ``text`` in order, as ``(word, hash)``.

    ``word`` is the place of an anchor's first word, counted from 0. Of equal smallest hashes
    any may lie at the edge.

    A null text counts as empty. A text without anchors (fewer than ``K`` words, or none that
    qualifies) has one: the hash of all its words, so equal texts always match and texts
    without words equal each other only.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    hashed = df.withColumn("__h", F.transform(words, lambda w: F.hash(w)))

    def anchor(first: Column, i: Column) -> Column:
        run = [first, *(F.get("__h", i + j) for j in range(1, K))]
        inner = F.least(*run[1:-1])
        closed = run[-1].isNotNull() & ((first <= inner) | (run[-1] <= inner))
        return F.when(closed, F.struct(i.alias("word"), F.hash(*run).alias("hash")))

    found = hashed.withColumn("__a", F.array_compact(F.transform("__h", anchor)))
    whole = F.array(F.struct(F.lit(0).alias("word"), F.hash("__h").alias("hash")))
    return found.withColumn(into, F.when(F.size("__a") > 0, F.col("__a")).otherwise(whole)).drop("__h", "__a")


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: the share of the distinct anchor hashes of both texts together that both have."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def fingerprint(hashes: Column) -> Column:
    """The distinct anchor hashes as one string of eight hex digits each, in order of the text."""
    digits = F.transform(F.array_distinct(hashes), lambda h: F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0"))
    return F.array_join(digits, "")


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of each document and of a later version, and how alike they are.

    ``versions`` has ``(doc_id, text, edited_text, next_text)``; ids may repeat and other
    columns are left out. Returns ``(doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, anchors, edited_anchors)``: ``near_edited``
    compares the text with the edited one and ``near_next`` with ``next_text``. Null texts count
    as empty. Every row is worked on by itself, so nothing is shuffled.
    """
    marked = versions
    for text, into in (("text", "anchors"), ("edited_text", "edited_anchors"), ("next_text", "next_anchors")):
        marked = with_anchors(marked, text, into)
    return marked.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        fingerprint(F.col("anchors.hash")).alias("fingerprint"),
        fingerprint(F.col("edited_anchors.hash")).alias("edited_fingerprint"),
        likeness(F.col("anchors.hash"), F.col("edited_anchors.hash")).alias("near_edited"),
        likeness(F.col("anchors.hash"), F.col("next_anchors.hash")).alias("near_next"),
        "anchors",
        "edited_anchors",
    )
