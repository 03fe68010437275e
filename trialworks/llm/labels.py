"""Labelled documents for training: a bounded sample, small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def with_label(docs: DataFrame, labels: DataFrame, column: str, usable: Column, limit: int = SAMPLE_ROWS) -> DataFrame:
    """Adds ``label``: 0 or 1 for at most ``limit`` labelled documents, else null.

    Labels are drawn by the hash of the document id among the rows that are ``usable``, the
    same in every run. A document labelled more than once takes its greatest label.
    """
    drawn = (
        labels.where(usable & F.col(column).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(column).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.drop("label").join(F.broadcast(drawn), "doc_id", "left")
