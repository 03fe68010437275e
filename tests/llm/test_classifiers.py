"""Held-out accuracy of the trained models, and their behaviour on odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from trialworks.llm.language_id import document_languages, identify_languages, learn_languages, score_languages, word_grams
from trialworks.llm.recurrent import WindowClassifier
from trialworks.llm.resampling import BUCKETS, resample, resampled_documents, with_log_weight
from trialworks.llm.toxicity import document_toxicity, score_toxicity
from trialworks.sources.tables import read_table

DOCUMENTS = "doc_id long, text string, lang string, label string"


def test_gradients_match_differences():
    random = np.random.default_rng(0)
    network = WindowClassifier(2, hidden=3)
    network.weights["attention"] += random.standard_normal(6)
    x, y = random.standard_normal((5, 4, 2)), np.array([0, 1, 1, 0, 1.0])

    def loss() -> float:
        p = network.predict(x)
        return -float(np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))

    for name, slope in network.gradients(x, y).items():
        weight = network.weights[name]
        for place in np.ndindex(weight.shape):
            kept = weight[place]
            weight[place] = kept + 1e-5
            above = loss()
            weight[place] = kept - 1e-5
            below = loss()
            weight[place] = kept
            assert abs((above - below) / 2e-5 - slope[place]) < 1e-6, name


def test_languages_of_held_out_documents(spark, medium_dir):
    truth = read_table(spark, medium_dir, "documents").where("lang is not null").select("doc_id", "lang")
    found = document_languages(spark, medium_dir).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_languages_of_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", ""), (2, "le chat et le chien", "fr", ""), (3, None, "en", "")]
    rows += [(4, "12 + 34 !", "fr", ""), (5, "", None, ""), (6, "the dog", None, ""), (6, "the dog", None, "")]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("held_out", F.col("lang").isNull())
    found = [(r.doc_id, r.lang_pred) for r in identify_languages(docs).orderBy("doc_id").collect()]
    assert found == [(1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en")]
    models = learn_languages(docs.where("lang is not null"))
    texts = [("²", 0), ("12 ½ _", 1), ("\u0301 1\u0301", 2), ("हिन्दी", 3)]
    earlier = spark.createDataFrame(texts, "text string, score int").withColumn("lang_pred", F.lit("old"))
    assert [r.lang_pred == "und" for r in score_languages(earlier, models).collect()] == [True, True, True, False]
    assert identify_languages(docs.limit(0)).count() == 0


def test_letters_keep_their_marks():
    grams, _ = word_grams(["हिन्दी".encode()])
    assert [chr(int(g) & 0xFFFF) for g in grams] == [*"हिन्दी", " "]


def test_rare_letters_stay_known_in_large_languages(spark):
    rows = [("en", "the cat sat on the mat " * 250_000), ("en", "a quiz"), ("fr", "le chat et le chien")]
    models = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert {ord(c) for c in "quiz"} <= set(models.grams[0].tolist())
    # After any context, the probabilities of all letters add up to one.
    for context in ("   ", " th", " qu", "cat"):
        start = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context))
        after = np.exp(models.score(models.grams[0] + np.uint64(start)).astype(float)).sum(axis=0)
        assert (after > 0.9).all() and (after < 1.001).all()


def test_toxicity_of_held_out_documents(spark, medium_dir):
    truth = read_table(spark, medium_dir, "labels").where("toxic is not null")
    found = document_toxicity(spark, medium_dir).where("held_out").join(truth, "doc_id")
    rates = dict(found.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert rates[1] > 0.5 and rates[0] < 0.03


def test_toxicity_of_odd_rows(spark):
    # Made up for this test.
    draw = random.Random(7)

    def calm() -> list[str]:
        return ["".join(draw.choices("aeioumnrst", k=draw.randint(2, 7))) for _ in range(12)]

    rows = [(i, " ".join(calm()), None, "") for i in range(90)]
    rows += [(100 + i, " ".join([*calm(), "horrid", "blob", *calm()]), None, "") for i in range(40)]
    labels = spark.createDataFrame([(r[0], int(r[0] >= 100)) for r in rows], "doc_id long, toxic int")
    odd = [(200, None, None, ""), (201, "", None, ""), (None, "a horrid blob", None, ""), (202, "x " * 50_000, None, "")]
    docs = spark.createDataFrame(rows + odd, DOCUMENTS)
    found = {r.doc_id: r.toxicity for r in score_toxicity(docs, labels).collect()}
    assert found[200] == found[201] == found[202] < 0.5 < found[None]
    assert all((found[r[0]] > 0.5) == (r[0] >= 100) for r in rows)
    assert score_toxicity(docs, labels.limit(0)).where("toxicity = 0").count() == len(rows + odd)
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_good_documents_are_drawn(spark, medium_dir):
    found = resampled_documents(spark, medium_dir).join(read_table(spark, medium_dir, "labels"), "doc_id")
    rates = dict(found.groupBy("quality").agg(F.avg(F.col("kept").cast("double"))).collect())
    assert rates[1] > 0.98 and rates[0] < 0.3


def test_texts_without_blanks_are_read_to_their_end(spark):
    rows = [(1, "a,b,c,d,e,f", None), (2, "a,b,c,d,e,g", None), (3, "a , b\n,c,d , e,f", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    ratios = np.random.default_rng(1).standard_normal(BUCKETS).astype(np.float32)
    found = {r.doc_id: r.log_weight for r in with_log_weight(docs, ratios).collect()}
    assert found[1] == found[3] != found[2]


def test_wrong_labels_do_not_keep_all(spark):
    # Made up for this test: one in twenty texts labelled good is of the bad kind.
    draw = random.Random(9)
    kinds = [i % 2 == 0 and i % 40 != 0 for i in range(1200)]
    rows = [(i, " ".join(draw.choices("abcdefgh" if k else "qrstuvwx", k=40)), None, "") for i, k in enumerate(kinds)]
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(1200)], "doc_id long, quality int")
    kept = {r.doc_id for r in resample(spark.createDataFrame(rows, DOCUMENTS), labels).where("kept").collect()}
    assert sum(i in kept for i, k in enumerate(kinds) if k) > 0.9 * sum(kinds)
    assert sum(i in kept for i, k in enumerate(kinds) if not k) < 0.1 * len(kinds)


def test_resampling_without_labels_keeps_all(spark):
    docs = spark.createDataFrame([(1, "a b", None, ""), (1, "a b", None, ""), (None, None, None, "")], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert resample(docs, labels).where("kept").count() == 3
    assert resample(docs.limit(0), labels).count() == 0
