"""Finds toxic documents with a recurrent network over windows of words.

Every word enters the network with two inputs: how telling the word itself is, and how telling
the characters in it are (its most telling run of 4 to 6 letters, which also catches inflected
and joined words never seen before). How telling a word or run is comes from the labelled
documents: the log odds of meeting it in a toxic one, and 0 unless it is met too often there to
be chance. A bidirectional gated network with attention pooling reads overlapping windows
of words; a document scores as high as its highest window.

Most windows hold no telling word at all. They are alike to the network, which reads one for all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialworks.llm.language_id import NOT_LETTERS
from trialworks.llm.near_duplicates import sets_of, word_hashes
from trialworks.llm.recurrent import WindowClassifier
from trialworks.llm.words import WordTable, text_groups
from trialworks.sources.tables import read_table

WINDOW, STEP = 16, 8
RUNS = (4, 5, 6)
TOXIC_FROM = 0.7
MOSTLY = 0.75
LEAST_DOCUMENTS = 4
SIEVE_BITS = 22
# The labelled documents learnt from: so many of each label, none longer than this, and so
# many bytes in all.
SAMPLE_ROWS = 2000
LONGEST_SAMPLE = 8000
SAMPLE_BYTES = 5 << 20
BASE = np.uint64(0x100000001B3)
MIX = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(whole, runs, owner)``: a hash per word, and hashes of its runs of letters.

    Letters count in lower case and with a blank before and after the word; a word without
    letters has the hash 0 and no runs.
    """
    text = NOT_LETTERS.sub("", b"\n".join(words).decode("utf-8", "replace").lower())
    spelled = [f" {w} " if w else "" for w in text.split("\n")] if words else []
    lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
    codes = np.frombuffer("".join(spelled).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.cumsum(lengths)
    place = np.arange(len(codes)) - np.repeat(ends - lengths, lengths)
    owner = np.repeat(np.arange(len(spelled)), lengths)
    powers = np.cumprod(np.full(max(lengths.max(initial=0), 1), BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(7)) * powers[place])])
    whole = (sums[ends] - sums[ends - lengths]) * MIX
    runs, owners = [], []
    for n in RUNS:
        keys = np.zeros(max(len(codes) - n + 1, 0), np.uint64)
        for i in range(n):
            keys = keys * BASE + codes[i : i + len(keys)]
        inside = place[: len(keys)] + n <= lengths[owner[: len(keys)]]
        runs.append(((keys ^ np.uint64(n)) * MIX)[inside])
        owners.append(owner[: len(keys)][inside])
    return whole, np.concatenate(runs), np.concatenate(owners)


def telling(documents: list[Callable[[], np.ndarray]], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and their log odds; ``documents`` give the distinct hashes of each document.

    A hash stays when at least ``MOSTLY`` of its documents are toxic, and so many that chance
    would give one such hash in a hundred samples. Hashes of few toxic documents cannot reach
    that; they are counted by their first bits and dropped before the rest are held in memory.
    """
    first_bits = np.uint64(64 - SIEVE_BITS)
    met = np.zeros(1 << SIEVE_BITS, np.uint16)
    for read in compress(documents, toxic):
        met[np.unique(read() >> first_bits)] += 1
    often = [own[met[own >> first_bits] >= LEAST_DOCUMENTS] for own in (read() for read in documents)]
    keys, n = np.unique(np.concatenate(often), return_counts=True)
    bad = np.zeros(len(keys))
    for own in compress(often, toxic):
        bad[np.searchsorted(keys, own)] += 1
    usual = np.clip(toxic.mean(), 0.01, 0.99)
    share = np.clip(bad / n, 1e-9, 1 - 1e-9)
    surprise = bad * np.log(share / usual) + (n - bad) * np.log((1 - share) / (1 - usual))
    odds = np.log((bad + 0.5) / (n - bad + 0.5) * (1 - usual) / usual)
    kept = (surprise > np.log(100 * max(np.count_nonzero(met), 1))) & (share >= MOSTLY)
    return keys[kept], odds[kept]


@dataclass
class ToxicityModel:
    words: tuple[np.ndarray, np.ndarray]
    runs: tuple[np.ndarray, np.ndarray]
    network: WindowClassifier

    def inputs(self, words: list[bytes]) -> np.ndarray:
        """Two numbers per word, 0 where nothing is telling."""
        whole, runs, owner = letter_runs(words)
        found = np.zeros((len(words), 2))
        found[:, 0] = _looked_up(self.words, whole)
        np.maximum.at(found[:, 1], owner, _looked_up(self.runs, runs))
        return found


def _looked_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    known, odds = table
    if not len(known):
        return np.zeros(len(keys))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, odds[at], 0.0)


def telling_windows(values: np.ndarray) -> np.ndarray:
    """``(n, WINDOW, 2)``: the windows of a document, every ``STEP`` words, that are not all 0."""
    met = np.flatnonzero(values.any(axis=1)) // STEP
    starts = np.unique(np.concatenate([met - i for i in range(WINDOW // STEP)])) * STEP
    starts = starts[starts >= 0]
    padded = np.concatenate([values, np.zeros((WINDOW, 2))])
    return padded[starts[:, None] + np.arange(WINDOW)]


def _unlike(texts: list[bytes]) -> list[int]:
    """Places of texts that are no near copy of an earlier one: two minhashes of word pairs are new."""
    seen, kept = set(), []
    for i, pairs in enumerate(sets_of(pa.array(texts, pa.binary()), WordTable(word_hashes), 2)):
        marks = set((pairs[:, None] * np.array([BASE, MIX])).min(axis=0).tolist()) if len(pairs) else set()
        if not marks & seen:
            kept.append(i)
        seen |= marks
    return kept


def fit_toxicity(texts: list[bytes], toxic: np.ndarray) -> ToxicityModel | None:
    """Learns from labelled texts; None unless there are some of either label."""
    chosen = _unlike(texts)
    documents, toxic = [texts[i].lower() for i in chosen], toxic[chosen]
    if not toxic.any() or toxic.all():
        return None
    words = telling([lambda d=d: np.unique(letter_runs(list(set(d.split())))[0]) for d in documents], toxic)
    runs = telling([lambda d=d: np.unique(letter_runs(list(set(d.split())))[1]) for d in documents], toxic)
    model = ToxicityModel(words, runs, WindowClassifier(2))
    windows, labels = [np.zeros((1, WINDOW, 2))], [0.0]
    for document, is_toxic in zip(documents, toxic):
        found = telling_windows(model.inputs(document.split()))
        if len(found):
            # The strongest window stands for the document.
            windows.append(found[[found.sum(axis=(1, 2)).argmax()]])
            labels.append(float(is_toxic))
        elif not is_toxic:
            windows.append(np.zeros((1, WINDOW, 2)))
            labels.append(0.0)
    model.network.fit(np.concatenate(windows), np.array(labels))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of a bounded sample, drawn by the hash of the document id."""
    drawn = (
        labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    order = F.xxhash64("doc_id")
    each = [drawn.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(SAMPLE_ROWS) for t in (0, 1)]
    chosen = docs.select("doc_id", "text").join(F.broadcast(each[0].unionByName(each[1])), "doc_id").where(F.octet_length("text") <= LONGEST_SAMPLE)
    # At most 2 * SAMPLE_ROWS documents are put in order here.
    held = F.sum(F.octet_length("text")).over(Window.orderBy(order, "doc_id", "text"))
    rows = chosen.withColumn("held", held).where(F.col("held") <= SAMPLE_BYTES).select("text", "toxic").toArrow()
    return [t.encode() for t in rows["text"].to_pylist()], rows["toxic"].to_numpy().astype(bool)


def with_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) to ``docs``, from the whole ``text`` of each row alone.

    Null and empty texts get the score of a text without telling words; without a model all get 0.
    A column ``toxicity`` that is there already is replaced.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        if model is None:
            for batch in batches:
                yield batch.append_column("toxicity", pa.array(np.zeros(len(batch))))
            return
        words, plain = WordTable(model.inputs), model.network.predict(np.zeros((1, WINDOW, 2)))[0]
        for batch in batches:
            texts, scores = batch.column("text").cast(pa.binary()), np.full(len(batch), plain)
            for first, last in text_groups(texts):
                ids, starts = words.read(texts.slice(first, last - first).to_pylist())
                met = np.flatnonzero(words.values.any(axis=1)[ids])
                rows = np.unique(np.searchsorted(starts, met, "right") - 1)
                windows = [telling_windows(words.values[ids[starts[i] : starts[i + 1]]]) for i in rows]
                if windows:
                    found = model.network.predict(np.concatenate(windows))
                    np.maximum.at(scores, first + np.repeat(rows, list(map(len, windows))), found)
            yield batch.append_column("toxicity", pa.array(scores))

    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{given}, toxicity double")


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """``docs`` with ``toxicity``, learnt from ``labels`` ``(doc_id, toxic)`` where ``usable``.

    Predictions use the text alone, so equal texts score alike. Without labels of both kinds
    every score is 0. An empty table gives an empty one.
    """
    texts, toxic = labelled_sample(docs, labels, F.lit(True) if usable is None else usable)
    return with_toxicity(docs, fit_toxicity(texts, toxic) if texts else None)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
