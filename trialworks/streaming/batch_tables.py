"""Idempotent per-batch tables for ``foreachBatch`` streaming jobs.

A micro-batch writes each of its outputs to ``<root>/<table>/batch_id=<N>`` with mode
``overwrite``, and a marker row to ``<root>/_batches/batch_id=<N>`` last of all. If a job
stops half-way through batch N, Structured Streaming runs batch N again with the same
input after the restart; the rerun overwrites whatever the first attempt wrote, and the
marker makes batch N visible only once all of its outputs are complete. Readers see only
marked batches, so a table never shows a half-written batch or a row twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKERS = "_batches"


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


class BatchTables:
    """Tables under ``root`` written one micro-batch partition at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str, batch_id: int | None = None) -> str:
        if batch_id is None:
            return _join(self.root, table)
        return _join(self.root, table, f"batch_id={batch_id}")

    def write(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Writes (or rewrites) the rows ``table`` received from batch ``batch_id``."""
        df.write.mode("overwrite").parquet(self.path(table, batch_id))

    def mark_done(self, batch_id: int) -> None:
        """Records that every output of ``batch_id`` is complete; call last in the batch."""
        marker = self.spark.range(1).select(F.lit(batch_id).cast("long").alias("done"))
        marker.write.mode("overwrite").parquet(self.path(MARKERS, batch_id))

    def _all(self, table: str, schema: T.StructType) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(self.path(table))
        except AnalysisException:
            return self.spark.createDataFrame([], full)

    def done_batches(self) -> DataFrame:
        """``(batch_id)`` of every completed batch."""
        return self._all(MARKERS, T.StructType([T.StructField("done", T.LongType())])).select("batch_id")

    def read(self, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Rows of ``table`` from completed batches (only those before ``before``, if given)."""
        rows = self._all(table, schema)
        done = self.done_batches()
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
            done = done.where(F.col("batch_id") < before)
        return rows.join(done, "batch_id", "left_semi")

    def read_rows(self, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """As :meth:`read`, without the ``batch_id`` column."""
        return self.read(table, schema, before).drop("batch_id")

    def latest_batch(self, table: str, schema: T.StructType, before: int) -> DataFrame:
        """Rows that ``table`` received from the latest completed batch before ``before``."""
        rows = self.read(table, schema, before)
        last = self.done_batches().where(F.col("batch_id") < before).agg(F.max("batch_id").alias("batch_id"))
        # A global aggregate: exactly one row.
        return rows.join(F.broadcast(last), "batch_id", "left_semi").drop("batch_id")
