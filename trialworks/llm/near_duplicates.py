"""Groups near-duplicate documents with MinHash and tensored banding.

A document is the set of its distinct runs of ``SHINGLE_WORDS`` words; two documents are
linked when their sets overlap by ``SIMILARITY`` or more (Jaccard). Candidates come from
hash tables whose keys pair a band of one small collection of minhashes with a band of
another. ``BANDS`` bands of ``ROWS`` minhashes from each side give ``BANDS ** 2`` tables of
``2 * ROWS`` minhashes, each of which separate tables would have to compute anew. A pair of
similarity 0.8 shares a bucket in 99.7 % of the cases, one of 0.3 in 5 %. Every link is
confirmed on the full sets.

Groups of copies can be large, so the pairs of a table bucket are never listed. Documents
with equal sets are merged first. A bucket offers each member its first member and the one
before; of all offers, a document is compared with the one made most often. Links found merge
documents into groups, and the buckets in which several groups still meet are searched again,
in another order, until a round finds hardly any further link. Documents that share a long passage but
are no near copies still meet in many buckets then. There every member is compared with all
members of other groups, in parts of bounded size, each against each, so that no pair that
shares a bucket stays untested unless links already join it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialworks.llm.tables import saved
from trialworks.llm.words import WordTable, text_groups
from trialworks.operators.graph import connected_components, linked_components
from trialworks.sources.tables import read_table

SHINGLE_WORDS = 4
SIMILARITY = 0.8
BANDS = 9
ROWS = 3
# Rounds end when one finds fewer links than this share of the texts; the rest is searched in full.
FEW_LINKS = 0.005
# In a bucket of so many, comparing with the first and the one before covers all pairs.
SMALL_BUCKET = 3
# Members compared with one copy of their bucket's first text; larger groups are split.
COMPARED_TOGETHER = 500
# Larger buckets are searched in parts of so many characters; each text counts as TEXT_CHARS more.
PART_CHARS = 2_000_000
TEXT_CHARS = 2_000
# Shingles that more texts hold are counted by matrix products, the others pair by pair.
FEW_TEXTS = 16
FACTORS = np.random.default_rng(20).integers(0, 1 << 63, 2 * BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(words: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words; of all words if there are fewer."""
    n = min(length, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs = (runs ^ words[i : len(words) - n + 1 + i]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def bands(found: np.ndarray) -> np.ndarray:
    """``2 * BANDS`` numbers, each made of ``ROWS`` minhashes; the halves are the two collections."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(found), 4096):
        part = found[start : start + 4096] * FACTORS[:, None]
        least = np.minimum(least, part.min(axis=1))
    found = np.zeros(2 * BANDS, np.uint64)
    for row in least.reshape(-1, ROWS).T:
        found = (found ^ row) * MIX
        found ^= found >> np.uint64(29)
    return found


def sets_of(texts: pa.Array, words: WordTable, length: int) -> Iterator[np.ndarray]:
    """The shingles of each text; ``words`` numbers words by :func:`word_hashes`."""
    for first, last in text_groups(texts):
        ids, starts = words.read(texts.slice(first, last - first).to_pylist())
        for start, end in zip(starts[:-1], starts[1:]):
            yield shingles(words.values[ids[start:end]], length)


def shingle_sets(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, set_id, bands)``; equal sets have equal ``set_id``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTable(word_hashes)
        for batch in batches:
            sizes, digests, found = [], [], []
            for s in sets_of(batch.column("text").cast(pa.binary()), words, length):
                sizes.append(len(s))
                digests.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                found.append(bands(s).view(np.int64) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(found, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_id binary, bands array<long>"
    )


def table_entries(sets: DataFrame) -> DataFrame:
    """``(key, node)``: the bucket of every node ``(node, bands)`` in each of the tables."""
    sides = F.sequence(F.lit(0), F.lit(BANDS - 1))
    keys = F.transform(
        sides,
        lambda i: F.transform(
            sides, lambda j: F.xxhash64(i, j, F.get("bands", i), F.get("bands", j + BANDS))
        ),
    )
    return sets.select(F.explode(F.flatten(keys)).alias("key"), "node")


def _offers(entries: DataFrame, bucket: list[str], order: Column) -> DataFrame:
    """``(node, other, members)``: what its buckets offer each node, if of another label.

    A bucket of ``members`` nodes offers each the first one in ``order`` and the one before.
    """
    members = Window.partitionBy(*bucket)
    in_order = members.orderBy(order, "node")
    member = F.struct("node", "label")
    return (
        entries.select(
            "node",
            "label",
            F.array(F.first(member).over(in_order), F.lag(member).over(in_order)).alias("offered"),
            F.count("*").over(members).alias("members"),
        )
        .select("node", "label", "members", F.explode("offered").alias("offered"))
        .where(F.col("offered.label") != F.col("label"))
        .select("node", F.col("offered.node").alias("other"), "members")
    )


def _as_pairs(offers: DataFrame) -> DataFrame:
    return offers.select(F.least("other", "node").alias("a"), F.greatest("other", "node").alias("b")).distinct()


def _best_pairs(offers: DataFrame) -> DataFrame:
    """``(a, b)``: each node with the one that is offered to it most often."""
    return _as_pairs(offers.groupBy("node").agg(F.mode("other", True).alias("other")))


def confirmed_links(
    docs: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY, length: int = SHINGLE_WORDS
) -> DataFrame:
    """The rows ``(a, b)`` of ``pairs`` whose full sets overlap by ``similarity`` or more.

    Every text is sent to the pairs it takes part in. Those of one ``a`` travel together,
    its own text first, so each task reads them in a row and holds two texts at a time.
    """
    percent = round(similarity * 100)
    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).alias("parts"))
    dealt = pairs.join(groups, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part"))
    wanted = dealt.select(F.col("b").alias("doc_id"), "a", "part", F.lit(True).alias("member")).unionByName(
        dealt.select(F.col("a").alias("doc_id"), "a", "part", F.lit(False).alias("member")).distinct()
    )
    texts = (
        docs.select("doc_id", "text")
        .join(wanted, "doc_id")
        .repartition("a", "part")
        .sortWithinPartitions("a", "part", "member")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, group, firsts = WordTable(word_hashes), None, []
        for batch in batches:
            a, b, part = (batch.column(c).to_pylist() for c in ("a", "doc_id", "part"))
            member, linked = batch.column("member").to_pylist(), []
            for i, found in enumerate(sets_of(batch.column("text").cast(pa.binary()), words, length)):
                if group != (a[i], part[i]):
                    group, firsts = (a[i], part[i]), []
                if not member[i]:
                    firsts.append(found)
                elif any(_alike(first, found, percent) for first in firsts):
                    linked.append(i)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").take(pa.array(linked, pa.int64())), pa.array([b[i] for i in linked], pa.int64())],
                ["a", "b"],
            )

    return texts.mapInArrow(compare, "a long, b long")


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.concatenate([x, y])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles sets ``i < j`` share, in row ``i`` and column ``j``; the rest means nothing."""
    found, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(found, kind="stable")
    owner, (_, column, holders) = owner[order], np.unique(found[order], return_inverse=True, return_counts=True)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    many = holders[column] > FEW_TEXTS
    places, rows = np.unique(column[many], return_inverse=True)[1], owner[many]
    for start in range(0, int(places.max(initial=-1)) + 1, 2048):
        low, high = np.searchsorted(places, [start, start + 2048])
        held = np.zeros((len(sets), 2048), np.float32)
        held[rows[low:high], places[low:high] - start] = 1
        shared += held @ held.T
    column, owner = column[~many], owner[~many]
    for step in range(1, FEW_TEXTS):
        same = column[step:] == column[:-step]
        np.add.at(shared, (owner[:-step][same], owner[step:][same]), 1)
    return shared


def _overlapping_joined(entries: DataFrame) -> DataFrame:
    """``(key, node, label)`` with buckets that share members made one where that saves pairs.

    Texts with a common passage meet in many tables, and would be compared in each. A chain of
    buckets that overlap becomes one bucket if its members make fewer pairs than the buckets do.
    """
    first = F.min("node").over(Window.partitionBy("key"))
    edges = saved(entries.select(first.alias("src"), F.col("node").alias("dst")).distinct(), "bucket-members")
    chains = connected_components(edges.select(F.col("dst").alias("node")), edges)
    apart = entries.groupBy("key").agg(F.min("node").alias("node"), F.pow(F.count("*"), F.lit(2)).alias("pairs"))
    apart = apart.join(chains, "node").groupBy("component").agg(F.sum("pairs").alias("apart"))
    together = chains.groupBy("component").agg(F.pow(F.count("*"), F.lit(2)).alias("together"))
    joined = apart.join(together, "component").where("together < apart").select("component", F.xxhash64("component").alias("joined"))
    return (
        entries.join(chains, "node")
        .join(joined, "component", "left")
        .select(F.coalesce("joined", "key").alias("key"), "node", "label")
        .distinct()
    )


def remaining_links(
    texts: DataFrame, entries: DataFrame, similarity: float = SIMILARITY, length: int = SHINGLE_WORDS
) -> DataFrame:
    """Links ``(a, b)`` that join all groups with linked members in a common bucket.

    ``entries`` has ``(key, node, label)``; nodes of one label are joined already. Buckets of up
    to ``SMALL_BUCKET`` members are left out.
    """
    percent = round(similarity * 100)
    mixed = entries.groupBy("key").agg(
        F.count_distinct("node").alias("n"), F.min("label").alias("least"), F.max("label").alias("most")
    )
    crowded = entries.join(mixed.where((F.col("n") > SMALL_BUCKET) & (F.col("least") < F.col("most"))).select("key"), "key", "left_semi")
    crowded = _overlapping_joined(saved(crowded.distinct(), "crowded-buckets"))
    sizes = texts.groupBy(F.col("doc_id").alias("node")).agg(F.sum(F.length("text") + TEXT_CHARS).alias("chars"))
    in_order = Window.partitionBy("key").orderBy("label", "node")
    placed = saved(
        crowded.join(sizes, "node")
        .select("key", "node", "label", F.floor(F.sum("chars").over(in_order) / PART_CHARS).alias("part")),
        "bucket-parts",
    )
    parts = placed.groupBy("key", "part").agg(F.min("label").alias("least"), F.max("label").alias("most"))
    meetings = (
        parts.toDF("key", "low", "least", "most")
        .join(parts.toDF("key", "high", "other_least", "other_most"), "key")
        .where("low <= high and least(least, other_least) < greatest(most, other_most)")
        .select("key", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("part"))
    )

    def compare(part: pa.Table) -> pa.Table:
        labels = part.column("label").to_numpy()
        sets = list(sets_of(part.column("text").combine_chunks().cast(pa.binary()), WordTable(word_hashes), length))
        sizes, shared = np.array([len(s) for s in sets]), shared_counts(sets)
        i, j = np.nonzero(np.triu(shared, 1))
        common = shared[i, j].astype(np.int64)
        linked = (100 * common >= percent * (sizes[i] + sizes[j] - common)) & (labels[i] != labels[j])
        above: dict[int, int] = {}
        for a, b in np.unique(np.stack([labels[i[linked]], labels[j[linked]]], axis=1), axis=0).tolist():
            while a in above:
                a = above[a]
            while b in above:
                b = above[b]
            if a != b:
                above[max(a, b)] = min(a, b)
        return pa.table({"a": pa.array(above.values(), pa.int64()), "b": pa.array(above.keys(), pa.int64())})

    return (
        texts.select(F.col("doc_id").alias("node"), "text")
        .join(placed.join(meetings, ["key", "part"]), "node")
        .select("key", "low", "high", "label", "text")
        .groupBy("key", "low", "high")
        .applyInArrow(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, length: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links reach from the document, ``kept`` marks the
    document with that id. Texts that are null or hold no words link with nothing. Rows that
    repeat an id count as one document with several texts; a row without id stays alone, with a null
    ``component_id``. An empty table gives an empty one; more columns are ignored.
    """
    sets = saved(shingle_sets(docs.select(F.col("doc_id").cast("long"), "text"), length), "shingle-sets")
    filled = sets.where("set_id is not null and doc_id is not null")
    classes = saved(
        filled.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "set-classes"
    )
    crowded = saved(_mixed(table_entries(classes).withColumn("label", F.col("node"))), "shared-buckets")
    # Only texts that meet others are compared; every round reads just those.
    texts = docs.select("doc_id", "text").join(crowded.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    texts = saved(texts, "compared-texts")
    pairs = saved(_best_pairs(_offers(crowded, ["key"], F.col("node"))), "pairs")
    # What is known so far is one label per linked document, so every round is planned alike.
    links, searched, labelled = None, 1, crowded
    while not pairs.isEmpty():
        found = saved(confirmed_links(texts, pairs, similarity, length), "links")
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        labels = linked_components(links.toDF("src", "dst"))
        links = labels.toDF("a", "b")
        # Buckets whose members are all joined have nothing more to offer.
        labelled = labelled.drop("label").join(labels, "node", "left")
        labelled = labelled.select("key", "node", F.coalesce("component", "node").alias("label"))
        labelled = saved(_mixed(labelled), "shared-buckets")
        if found.count() < FEW_LINKS * texts.count():
            break
        # Members meet others in each table and round, and a further band, which differs between
        # tables, brings the most similar ones of a bucket together.
        shuffled = F.xxhash64(F.lit(searched), "key", "node")
        closer = labelled.join(classes.select("node", "bands"), "node").select(
            "key",
            "node",
            "label",
            F.get("bands", F.pmod(F.col("key") + searched, F.lit(2 * BANDS))).alias("band"),
        )
        pairs = saved(_best_pairs(_offers(closer, ["key", "band"], shuffled)), "pairs")
        searched += 1
    # In small buckets the offers are all the pairs there are.
    few = saved(_as_pairs(_offers(labelled, ["key"], F.col("node")).where(F.col("members") <= SMALL_BUCKET)), "pairs")
    remaining = confirmed_links(texts, few, similarity, length).unionByName(
        remaining_links(texts, labelled, similarity, length)
    )
    remaining = saved(remaining, "remaining-links")
    links = remaining if links is None else links.unionByName(remaining)
    return _with_components(sets, filled, classes, links)


def _mixed(entries: DataFrame) -> DataFrame:
    """Entries ``(key, node, label)`` of buckets that hold more than one label."""
    bucket = Window.partitionBy("key")
    return (
        entries.withColumn("__low", F.min("label").over(bucket))
        .withColumn("__high", F.max("label").over(bucket))
        .where("__low < __high")
        .select("key", "node", "label")
    )


def _with_components(sets: DataFrame, filled: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    copies = filled.join(classes.select("set_id", "node"), "set_id").where("doc_id != node")
    edges = copies.select(F.col("node").alias("src"), F.col("doc_id").alias("dst")).distinct()
    labels = linked_components(edges.unionByName(links.toDF("src", "dst")))
    return (
        sets.select("doc_id", "n_shingles")
        .join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among the ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
