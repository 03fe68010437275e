"""Identifies languages with one character language model per language.

The models are interpolated Kneser-Ney models of four characters over the letters of words:
the probability of a letter given the three before it, backing off to shorter contexts by how
many different letters follow them. A text gets the language whose model needs the fewest
nats per letter (length-normalised cross-entropy). Texts that even the best model finds
harder than nearly all training texts of its language are marked as rejected.

An n-gram is four 16-bit character codes packed in one 64-bit number. A model is a few sorted
arrays of such numbers with a log probability per language beside them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialworks.llm.tables import saved
from trialworks.llm.words import WordTable, text_groups
from trialworks.sources.tables import read_table

ORDER = 4
UNKNOWN_LANGUAGE = "und"
# Everything but letters with their marks (vowel signs, accents). Marks without a letter go too.
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}\n]+\p{M}*|^\p{M}+", regex.MULTILINE)
# Three and four characters seen less often than the root of this share of a language's letters
# get no probability of their own; how many have one grows with the input.
LEAST_SHARE = 5e-7
REJECTED_SHARE = 0.001


def _masked(keys: np.ndarray, length: int) -> np.ndarray:
    return keys & np.uint64((1 << 16 * length) - 1)


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the words' letters in lower case, and the word number of each.

    A word is read from a blank before it up to the blank after it. Words without letters
    have none.
    """
    text = NOT_LETTERS.sub("", b"\n".join(words).decode("utf-8", "replace").lower())
    spelled = [f"   {w} " if w else "" for w in text.split("\n")] if words else []
    codes = np.frombuffer("".join(spelled).encode("utf-16-le", "surrogatepass"), "<u2").astype(np.uint64)
    lengths = np.array([len(w) if w.isascii() else len(w.encode("utf-16-le", "surrogatepass")) // 2 for w in spelled], np.int64)
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys = np.zeros(len(codes), np.uint64)
    for back in range(ORDER):
        keys[ORDER - 1 :] |= codes[ORDER - 1 - back : len(codes) - back] << np.uint64(16 * back)
    owner = np.repeat(np.arange(len(spelled)), lengths)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = place >= ORDER - 1
    return keys[inside], owner[inside]


def count_grams(docs: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over every row of ``docs`` ``(lang, text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        for batch in batches:
            texts, langs = batch.column("text").cast(pa.binary()), batch.column("lang").to_pylist()
            for first, last in text_groups(texts):
                words: dict[str, Counter] = defaultdict(Counter)
                for i in range(first, last):
                    words[langs[i]].update((texts[i].as_py() or b"").split())
                for lang, found in words.items():
                    keys, owner = word_grams(list(found))
                    totals[lang].append(_summed(keys, np.fromiter(found.values(), np.int64, len(found))[owner]))
                    if len(totals[lang]) > 8:
                        totals[lang] = [_summed(*map(np.concatenate, zip(*totals[lang])))]
        for lang, parts in totals.items():
            keys, n = _summed(*map(np.concatenate, zip(*parts)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)],
                ["lang", "gram", "n"],
            )

    return docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")
    )


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[starts], np.add.reduceat(n, starts) if len(starts) else n


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted table, and which of them are there."""
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys) if len(table) else np.zeros(len(keys), bool)


@dataclass
class LanguageModels:
    """Log probabilities per n-gram and language, and log weights of the shorter contexts."""

    languages: list[str]
    grams: list[np.ndarray]  # by length - 1
    log_probs: list[np.ndarray]
    contexts: list[np.ndarray]
    log_backoffs: list[np.ndarray]
    log_unseen: float

    def score(self, keys: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Log probability of each n-gram's last character, one column per language."""
        if length == 0:
            return np.full((len(keys), len(self.languages)), self.log_unseen, np.float32)
        keys = _masked(keys, length)
        at, known = _find(self.grams[length - 1], keys)
        out = np.empty((len(keys), len(self.languages)), np.float32)
        out[known] = self.log_probs[length - 1][at[known]]
        if not known.all():
            rest = keys[~known]
            at, seen = _find(self.contexts[length - 1], rest >> np.uint64(16))
            weight = np.zeros((len(rest), len(self.languages)), np.float32)
            weight[seen] = self.log_backoffs[length - 1][at[seen]]
            out[~known] = weight + self.score(rest, length - 1)
        return out


def count_levels(counted: DataFrame) -> DataFrame:
    """``(lang, length, gram, n, total, discount)`` from ``(lang, gram, n)`` of the longest n-grams.

    Shorter n-grams count how many different characters come before them. ``total`` is the sum
    of ``n`` over all n-grams with the same context and ``discount`` belongs to language and
    length; both are taken before rare n-grams are left out.
    """
    letters = counted.groupBy("lang").agg(F.sqrt(F.sum("n") * LEAST_SHARE).alias("least"))
    level, levels = counted.select("lang", "gram", "n", F.col("n").alias("seen")), []
    for length in range(ORDER, 0, -1):
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = F.least(F.greatest(once / F.greatest(once + 2 * twice, F.lit(1)), F.lit(0.1)), F.lit(0.9))
        context = Window.partitionBy("lang", F.shiftrightunsigned("gram", 16))
        levels.append(
            level.withColumn("total", F.sum("n").over(context))
            .join(F.broadcast(letters), "lang")
            .where((F.lit(length) <= 2) | (F.col("seen") >= F.col("least")))
            .join(F.broadcast(level.groupBy("lang").agg(discount.alias("discount"))), "lang")
            .select("lang", F.lit(length).alias("length"), "gram", "n", "total", "discount")
        )
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * (length - 1)) - 1))
        level = level.groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n"), F.sum("seen").alias("seen"))
    return reduce(DataFrame.unionByName, levels)


def fit_models(rows: pa.Table) -> LanguageModels:
    """Interpolated Kneser-Ney models from the rows of :func:`count_levels`.

    What n-grams without a row would get goes to the shorter context.
    """
    languages, lang = np.unique(rows["lang"].to_numpy(), return_inverse=True)
    lengths, keys = rows["length"].to_numpy(), rows["gram"].to_numpy().view(np.uint64)
    shares = (rows["n"].to_numpy() - rows["discount"].to_numpy()) / rows["total"].to_numpy()
    letters = len(np.unique(keys[lengths == 1]))
    models = LanguageModels(languages.tolist(), [], [], [], [], -float(np.log(letters + 1)))
    for length in range(1, ORDER + 1):
        grams = np.unique(keys[lengths == length])
        contexts = np.unique(grams >> np.uint64(16))
        context_of = np.searchsorted(contexts, grams >> np.uint64(16))
        shorter = np.exp(models.score(grams, length - 1).astype(np.float64))
        probs, backoffs = np.empty((len(grams), len(languages))), np.ones((len(contexts), len(languages)))
        for j in range(len(languages)):
            mine, own = (lengths == length) & (lang == j), np.zeros(len(grams))
            own[np.searchsorted(grams, keys[mine])] = shares[mine]
            backoffs[:, j] -= np.bincount(context_of, own, len(contexts))
            probs[:, j] = own + backoffs[context_of, j] * shorter[:, j]
        models.grams.append(grams)
        models.log_probs.append(np.log(probs).astype(np.float32))
        models.contexts.append(contexts)
        models.log_backoffs.append(np.log(backoffs).astype(np.float32))
    return models


def learn_languages(docs: DataFrame) -> LanguageModels | None:
    """Models of all languages named in ``docs`` ``(lang, text)``; None if there is no letter."""
    rows = count_levels(saved(count_grams(docs.where("lang is not null")), "letter-grams")).toArrow()
    return fit_models(rows) if len(rows) else None


def score_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``(*other columns, lang_pred, score, nats_per_letter)`` from the ``text`` of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    results = {"lang_pred": "string", "score": "double", "nats_per_letter": "double"}
    kept = [c for c in docs.columns if c != "text" and c not in results]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        width = len(models.languages) if models else 0

        def features(words: list[bytes]) -> np.ndarray:
            keys, owner = word_grams(words)
            values = np.zeros((len(words), width + 1))
            if models:
                for j, column in enumerate(models.score(keys).T):
                    values[:, j] = np.bincount(owner, column, len(words))
            values[:, -1] = np.bincount(owner, minlength=len(words))
            return values

        words = WordTable(features)
        for batch in batches:
            texts, found = batch.column("text").cast(pa.binary()), []
            for first, last in text_groups(texts):
                ids, starts = words.read(texts.slice(first, last - first).to_pylist(), bytes.split)
                for start, end in zip(starts[:-1], starts[1:]):
                    found.append(words.values[ids[start:end]].sum(axis=0))
            sums = np.array(found).reshape(-1, width + 1)
            letters = sums[:, -1]
            if width:
                means = sums[:, :-1] / np.maximum(letters, 1)[:, None]
                best = means.argmax(axis=1)
                # How sure: the share of the best language when a hundred letters count.
                chance = 1 / np.exp((means - means.max(axis=1, keepdims=True)) * np.minimum(letters, 100)[:, None]).sum(axis=1)
                names = [models.languages[b] if n else UNKNOWN_LANGUAGE for b, n in zip(best, letters)]
                nats = np.where(letters > 0, -means.max(axis=1), np.nan)
            else:
                names, chance, nats = [UNKNOWN_LANGUAGE] * len(sums), np.zeros(len(sums)), np.full(len(sums), np.nan)
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in kept],
                    pa.array(names, pa.string()),
                    pa.array(np.where(letters > 0, chance, 0.0)),
                    pa.array(nats, from_pandas=True),
                ],
                [*kept, *results],
            )

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    return docs.select(*kept, "text").mapInArrow(score, ", ".join([*schema, *map(" ".join, results.items())]))


def identify_languages(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, nats_per_letter, rejected)`` for every row.

    ``docs`` has ``(doc_id, text, lang, held_out)``. Models are learnt from all texts whose
    language is given and that are not held out; predictions use the text alone. A text that
    is null or has no letter is ``und`` with score 0, as is every text when nothing can be
    learnt. Repeated rows get equal results; an empty table gives an empty one.
    """
    docs = docs.select("doc_id", "text", "lang", F.col(held_out).alias("held_out"))
    models = learn_languages(docs.where(~F.col("held_out")))
    scored = saved(score_languages(docs, models), "languages")
    limits = (
        scored.where(~F.col("held_out") & (F.col("lang") == F.col("lang_pred")))
        .groupBy("lang_pred")
        .agg(F.percentile_approx("nats_per_letter", 1 - REJECTED_SHARE, 10_000).alias("__limit"))
    )
    return scored.join(F.broadcast(limits), "lang_pred", "left").select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "nats_per_letter",
        F.coalesce(F.col("nats_per_letter") > F.col("__limit"), F.col("nats_per_letter").isNull()).alias("rejected"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_languages(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2))
