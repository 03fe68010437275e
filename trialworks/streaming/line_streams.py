"""Cleaning registry and penalty lines continuously as export files are loaded.

The input is a streaming line table ``(line_id, source_file, line_no, value, file_modified,
loaded_at)``, arriving in load order, with late files and repeated loads. Each job:

1. drops repeated loads of a file line with Structured Streaming's stateful
   ``dropDuplicates(source_file, line_no)``: the seen keys live in the state store of the
   checkpoint, distributed by key, so a restart never lets a repeat through;
2. hands each micro-batch to ``foreachBatch``, which recognises header lines by their text
   (against the header of every file seen so far, kept as a table of its own), cleans the
   data lines with the same expressions as the batch jobs, and writes each output to a
   per-batch partition (see :mod:`trialworks.streaming.batch_tables`).

Lines whose file header has not arrived yet are parked in a ``pending`` table and retried
in the next batch, so the result never depends on how the input was cut into batches.
Reports kept up to date by the trial stream are stored as per-batch count deltas and
summed when read, so restarts keep every count and a late file updates the months (or
conditions) it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trialworks.functions.text import split_list, strip_trailing_cr, year_month
from trialworks.operators.views import create_result_view
from trialworks.plans.penalties import fill_optional_blanks, malformed_rows, parse_data_lines, penalty_records
from trialworks.plans.trials import classify_lines, clean_rows, rejected_rows
from trialworks.schemas import CLEAN_PENALTIES_SCHEMA, CLEAN_TRIALS_SCHEMA
from trialworks.streaming.batch_tables import BatchTables

LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
HEADER_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("header", T.StringType())]
)
REJECTED_SCHEMA = T.StructType([*LINE_SCHEMA.fields, T.StructField("reason", T.StringType())])
MALFORMED_SCHEMA = T.StructType([*LINE_SCHEMA.fields, T.StructField("n_fields", T.IntegerType())])
COMPLETIONS_DELTA_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("n", T.LongType())]
)
CONDITION_DELTA_SCHEMA = T.StructType(
    [T.StructField("condition", T.StringType()), T.StructField("n", T.LongType())]
)

# Tables written by the trial stream.
CLEAN = "clean_trials"
REJECTED = "rejected_trials"
HEADERS = "headers"
PENDING = "pending"
COMPLETIONS_DELTA = "completions_per_month_delta"
CONDITIONS_DELTA = "condition_counts_delta"
# Tables written by the penalty stream.
PENALTIES = "clean_penalties"
MALFORMED = "malformed_penalty_lines"


def _split_batch(tables: BatchTables, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(data lines with a known header, lines still waiting for their header, new headers)."""
    lines = batch.select("source_file", "line_no", strip_trailing_cr("value").alias("value"))
    candidates = lines.unionByName(tables.latest_batch(PENDING, LINE_SCHEMA, before=batch_id))
    new_headers = candidates.where(F.col("line_no") == 0).select(
        "source_file", F.col("value").alias("header")
    )
    known = (
        tables.read_rows(HEADERS, HEADER_SCHEMA, before=batch_id)
        .unionByName(new_headers)
        .dropDuplicates(["source_file"])
        .withColumnRenamed("source_file", "__file")
    )
    flagged = candidates.join(known, candidates["source_file"] == known["__file"], "left")
    resolved = flagged.where(F.col("header").isNotNull())
    data = resolved.where(F.col("value") != F.col("header")).select("source_file", "line_no", "value")
    waiting = flagged.where(F.col("header").isNull()).select("source_file", "line_no", "value")
    return data, waiting, new_headers


def _trial_batch(tables: BatchTables, reports: tuple[str, ...]) -> Callable[[DataFrame, int], None]:
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            data, waiting, new_headers = _split_batch(tables, batch, batch_id)
            classified = classify_lines(data).persist()
            clean = clean_rows(classified)
            tables.write(CLEAN, clean, batch_id)
            tables.write(REJECTED, rejected_rows(classified), batch_id)
            tables.write(HEADERS, new_headers, batch_id)
            tables.write(PENDING, waiting, batch_id)
            if "completions_per_month" in reports:
                done = tables.spark.read.parquet(tables.path(CLEAN, batch_id))
                delta = (
                    done.where(F.col("completion").startswith("2023-"))
                    .groupBy(year_month("completion").alias("month"))
                    .agg(F.count(F.lit(1)).alias("n"))
                )
                tables.write(COMPLETIONS_DELTA, delta, batch_id)
            if "condition_counts" in reports:
                done = tables.spark.read.parquet(tables.path(CLEAN, batch_id))
                delta = (
                    done.where(F.col("conditions").isNotNull())
                    .select(F.explode(split_list("conditions")).alias("condition"))
                    .groupBy("condition")
                    .agg(F.count(F.lit(1)).alias("n"))
                )
                tables.write(CONDITIONS_DELTA, delta, batch_id)
            tables.mark_done(batch_id)
            classified.unpersist()
        finally:
            batch.unpersist()

    return process


def _penalty_batch(tables: BatchTables) -> Callable[[DataFrame, int], None]:
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            data, waiting, new_headers = _split_batch(tables, batch, batch_id)
            parsed = parse_data_lines(data).persist()
            tables.write(PENALTIES, fill_optional_blanks(penalty_records(parsed)), batch_id)
            tables.write(MALFORMED, malformed_rows(parsed), batch_id)
            tables.write(HEADERS, new_headers, batch_id)
            tables.write(PENDING, waiting, batch_id)
            tables.mark_done(batch_id)
            parsed.unpersist()
        finally:
            batch.unpersist()

    return process


def _start(
    source: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    name: str | None,
    available_now: bool,
    redelivery_horizon: str | None = None,
) -> StreamingQuery:
    keys = ["source_file", "line_no"]
    if redelivery_horizon is None:
        # Exact: every key ever seen stays in the state store.
        deduped = source.select(*keys, "value").dropDuplicates(keys)
    else:
        # Bounded state: keys are forgotten once the load-time watermark passes them, so a
        # reload later than the horizon would be cleaned again.
        deduped = (
            source.select(*keys, "value", "loaded_at")
            .withWatermark("loaded_at", redelivery_horizon)
            .dropDuplicatesWithinWatermark(keys)
            .drop("loaded_at")
        )
    writer = deduped.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_trial_cleaning_stream(
    source: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    reports: tuple[str, ...] = (),
    name: str | None = None,
    available_now: bool = False,
    redelivery_horizon: str | None = None,
) -> StreamingQuery:
    """Starts the registry cleaning stream; ``reports`` may hold 'completions_per_month' and
    'condition_counts' to keep those reports up to date as well.

    By default repeated loads are dropped however late they come, which keeps one state
    key per file line. ``redelivery_horizon`` (e.g. '120 days') bounds that state instead,
    for deployments where a file is never reloaded later than that after its first load.
    """
    tables = BatchTables(source.sparkSession, out_dir)
    return _start(source, _trial_batch(tables, reports), checkpoint_dir, name, available_now, redelivery_horizon)


def start_penalty_cleaning_stream(
    source: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    name: str | None = None,
    available_now: bool = False,
    redelivery_horizon: str | None = None,
) -> StreamingQuery:
    """Starts the penalty cleaning stream (see :func:`start_trial_cleaning_stream` for
    ``redelivery_horizon``)."""
    tables = BatchTables(source.sparkSession, out_dir)
    return _start(source, _penalty_batch(tables), checkpoint_dir, name, available_now, redelivery_horizon)


# --- reading the results ------------------------------------------------------------------


def streamed_clean_trials(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean trial rows written so far by completed batches."""
    return BatchTables(spark, out_dir).read_rows(CLEAN, CLEAN_TRIALS_SCHEMA)


def streamed_rejected_trials(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined registry lines written so far."""
    return BatchTables(spark, out_dir).read_rows(REJECTED, REJECTED_SCHEMA)


def streamed_clean_penalties(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean penalty rows written so far."""
    return BatchTables(spark, out_dir).read_rows(PENALTIES, CLEAN_PENALTIES_SCHEMA)


def streamed_malformed_penalty_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined penalty lines written so far."""
    return BatchTables(spark, out_dir).read_rows(MALFORMED, MALFORMED_SCHEMA)


def streamed_completions_per_month(spark: SparkSession, out_dir: str) -> DataFrame:
    """The 2023 completions-per-month report over every completed batch, in month order,
    published as the view ``stream_completions_per_month``."""
    deltas = BatchTables(spark, out_dir).read_rows(COMPLETIONS_DELTA, COMPLETIONS_DELTA_SCHEMA)
    report = (
        deltas.groupBy("month")
        .agg(F.sum("n").cast("bigint").alias("num_completed_studies"))
        .orderBy("month")
    )
    return create_result_view(report, "stream_completions_per_month")


def streamed_condition_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running counts of every condition item over every completed batch, published as the
    view ``stream_condition_counts``."""
    deltas = BatchTables(spark, out_dir).read_rows(CONDITIONS_DELTA, CONDITION_DELTA_SCHEMA)
    report = (
        deltas.groupBy("condition")
        .agg(F.sum("n").cast("bigint").alias("frequency"))
        .orderBy(F.col("frequency").desc(), F.col("condition").asc())
    )
    return create_result_view(report, "stream_condition_counts")
