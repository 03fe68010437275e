"""The whole chain of stages on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_become_full_sequences(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    lengths = [r[1] for r in packed.groupBy("sequence_id").agg(F.sum("length")).collect()]
    assert lengths and max(lengths) == 2048
    assert sum(n != 2048 for n in lengths) <= 11


def test_near_duplicates_are_told_by_runs_of_five_words(spark):
    words = [f"w{i}" for i in range(400)]
    # One changed word in 40 leaves 82 % of the runs of four words, but 78 % of those of five.
    some = ["other" + w if i % 40 == 20 else w for i, w in enumerate(words)]
    few = ["another" + w if i % 200 == 20 else w for i, w in enumerate(words)]
    rows = [(i, " ".join(w), "en", "web", 0) for i, w in enumerate([words, some, few])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 1]
