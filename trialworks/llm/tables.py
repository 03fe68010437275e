"""Intermediate tables in the session's shared folder, and the corpus tables' columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialworks.session import scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and returns the table read back.

    Cuts the lineage: what follows reads the stored rows, also after an executor is lost,
    and values that depend on the run (row ids) are fixed from here on.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
