"""Selects documents by importance resampling with hashed n-gram models.

Two generative models, bags of hashed words, punctuation and their bigrams, are fitted: one
to documents labelled as good (the target) and one to all documents (the raw corpus). The
ratio of a document's probabilities under both is its importance weight. Adding Gumbel noise
to the log weights and keeping the k largest draws k documents without replacement in
proportion to their weights.

Weights are averages per n-gram, so that a document's length does not decide. The number
drawn is the number of documents whose ratio lies above a cut, set just below the labelled
good documents that the target model has not seen, or where these and the bad ones are told
apart best if they overlap; documents are only exchanged by chance
where the models cannot tell them apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.llm.labels import with_label
from trialworks.llm.tables import saved
from trialworks.llm.words import WordTable, text_groups
from trialworks.sources.tables import read_table

BUCKETS = 1 << 16
# Runs of letters and runs of symbols, without white space.
TOKEN = re.compile(rb"[a-z0-9_\x80-\xff]+|[^a-z0-9_\x80-\xff\x20\x09-\x0D]+")
# Added to observed and expected counts of an n-gram.
PRIOR = 4.0
# The cut lies this share of the way from the lowest good documents to the middle of the bad ones.
MARGIN = 0.1
# Noise has a standard deviation of about 1.3; weights are multiplied by this before it is added.
SHARPNESS = 200.0
MIX = np.uint64(0x9E3779B97F4A7C15)


def token_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def tokens_of(text: bytes) -> list[bytes]:
    return TOKEN.findall(text.lower())


def ngram_buckets(tokens: np.ndarray) -> np.ndarray:
    """The buckets of all tokens and all pairs of neighbours of one text, given their hashes."""
    pairs = (tokens[:-1] * MIX + tokens[1:]) * MIX
    return (np.concatenate([tokens * MIX, pairs]) >> np.uint64(48)).astype(np.int64)


def fit_log_ratio(docs: DataFrame) -> np.ndarray:
    """Log of target over raw probability per n-gram bucket; ``docs`` has ``(text, fits)``.

    The raw model counts every document, the target model those where ``fits`` is true. What
    reaches the driver is one row per bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, raw, target = WordTable(token_hashes), np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            texts, fits = batch.column("text").cast(pa.binary()), batch.column("fits").to_pylist()
            for found, fit in zip(_buckets_of(texts, words), fits):
                if fit:
                    np.add.at(target, found, 1)
                np.add.at(raw, found, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)], ["bucket", "raw", "target"]
        )

    rows = (
        docs.select("text", "fits")
        .mapInArrow(count, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[rows["bucket"].to_numpy()] = rows["raw"].to_numpy()
    target[rows["bucket"].to_numpy()] = rows["target"].to_numpy()
    # Counts expected if the target were like the raw corpus; PRIOR draws rare n-grams to a ratio of 1.
    expected = raw * target.sum() / max(raw.sum(), 1)
    return np.log((target + PRIOR) / (expected + PRIOR)).astype(np.float32)


def _buckets_of(texts: pa.Array, words: WordTable) -> Iterator[np.ndarray]:
    for first, last in text_groups(texts):
        ids, starts = words.read(texts.slice(first, last - first).to_pylist(), tokens_of)
        for start, end in zip(starts[:-1], starts[1:]):
            yield ngram_buckets(words.values[ids[start:end]])


def with_log_weight(docs: DataFrame, log_ratio: np.ndarray) -> DataFrame:
    """``(doc_id, label, log_weight)``: the mean log ratio of a text's n-grams, 0 without any."""
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratio)  # BUCKETS numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTable(token_hashes)
        for batch in batches:
            found = _buckets_of(batch.column("text").cast(pa.binary()), words)
            weights = [float(ratios.value[b].mean()) if len(b) else 0.0 for b in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(weights, pa.float64())],
                ["doc_id", "label", "log_weight"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "label", "text").mapInArrow(score, f"doc_id {kind}, label int, log_weight double")


def largest_from(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, found by counting values in ever finer ranges."""
    if k <= 0:
        return float("inf")
    low, high = df.agg(F.min(column), F.max(column)).first()
    while True:
        width = (high - low) / 1000
        if not width or low + width == low:
            return low
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        inside = df.where((F.col(column) >= low) & (F.col(column) <= high))
        ranges = inside.groupBy(place.alias("place")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        )
        for found in sorted(ranges.collect(), key=lambda r: -r.place):
            if k <= found.n:
                break
            k -= found.n
        low, high = found.low, found.high


def cut_between(good: np.ndarray, bad: np.ndarray) -> float:
    """The least weight to keep, from the percentiles 0 to 100 of good and bad documents.

    If the lowest good ones reach down to the middle of the bad ones, it is the weight at which
    the shares of good documents below and of bad ones above add up to the least.
    """
    if good[1] > bad[50]:
        return float(good[1] - MARGIN * (good[1] - bad[50]))
    cuts = np.sort(np.concatenate([good, bad]))
    return float(cuts[np.argmin(np.searchsorted(np.sort(good), cuts) - np.searchsorted(np.sort(bad), cuts))])


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """``(doc_id, log_weight, kept)`` for every row of ``docs``.

    ``labels`` has ``(doc_id, quality)``, 1 for documents like those wanted; a bounded sample
    of them is used. Null and empty texts weigh as much as the average document. Rows with
    equal id and text get equal results. Without labels of both kinds everything is kept.
    """
    labelled = with_label(docs.select("doc_id", "text"), labels, "quality", F.lit(True))
    fitting = F.xxhash64(F.lit("fit"), "doc_id") % 2 == 0
    log_ratio = fit_log_ratio(labelled.withColumn("fits", (F.col("label") == 1) & fitting))
    weighed = saved(with_log_weight(labelled, log_ratio), "log-weights")
    held_out = weighed.where(~fitting & F.col("label").isNotNull())
    good, bad = held_out.agg(
        *(F.percentile(F.when(F.col("label") == kind, F.col("log_weight")), [i / 100 for i in range(101)]) for kind in (1, 0))
    ).first()
    if good is None or bad is None:
        return weighed.select("doc_id", "log_weight", F.lit(True).alias("kept"))
    cut = cut_between(np.array(good), np.array(bad))
    # Gumbel noise from the document's own hash: the same draw in every run.
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = weighed.withColumn("__key", F.col("log_weight") * SHARPNESS - F.log(-F.log(uniform)))
    k = weighed.where(F.col("log_weight") >= cut).count()
    return drawn.select("doc_id", "log_weight", (F.col("__key") >= largest_from(drawn, "__key", k)).alias("kept"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document of the ``documents`` table, and whether it is drawn."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
