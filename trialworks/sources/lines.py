"""File lines as loaded: one row per physical line, possibly loaded more than once.

A raw line table has ``(line_id, source_file, line_no, value, file_modified, loaded_at)``.
A file may be loaded again later, so the same ``(source_file, line_no)`` can appear in
several rows. Every job here first reduces the table to one row per file line, then
recognises header lines by their text: a line is a header when it equals the text at
line 0 of the same file, wherever it occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialworks.functions.text import strip_trailing_cr


def distinct_file_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)`` with its text, one trailing CR removed.

    Repeated loads carry the same text; should they ever differ, the latest load wins
    (greatest ``loaded_at``, then ``line_id``), so the result never depends on order.
    The window is partitioned by file *and* line number: a partition holds only the
    loads of one line, and a file holding a large share of all lines still spreads over
    every reducer.
    """
    latest_first = Window.partitionBy("source_file", "line_no").orderBy(
        F.col("loaded_at").desc(), F.col("line_id").desc()
    )
    ranked = lines.select(
        "source_file", "line_no", "value", F.row_number().over(latest_first).alias("__load")
    )
    return ranked.where(F.col("__load") == 1).select(
        "source_file", "line_no", strip_trailing_cr("value").alias("value")
    )


def file_headers(file_lines: DataFrame, file_key: list[str] | None = None) -> DataFrame:
    """``(*file_key, header)``: the text at line 0 of each file."""
    file_key = file_key or ["source_file"]
    return file_lines.where(F.col("line_no") == 0).select(*file_key, F.col("value").alias("header"))


def with_header_flag(file_lines: DataFrame, file_key: list[str] | None = None) -> DataFrame:
    """Adds ``is_header``: the line equals the text at line 0 of its file.

    ``file_key`` names the columns that identify a file (``source_file`` by default, an
    archive id for unpacked members). The join key is the file *and* the line text, so
    only lines that repeat a header share a key with it; a hot file does not funnel into
    one task. The header side is one row per file; adaptive execution broadcasts it when
    its measured size is small and otherwise keeps a sort-merge join.
    """
    file_key = file_key or ["source_file"]
    headers = file_headers(file_lines, file_key)
    headers = headers.select(*[F.col(k).alias(f"__h_{k}") for k in file_key], "header")
    cond = F.col("value") == F.col("header")
    for k in file_key:
        cond = cond & (F.col(k) == F.col(f"__h_{k}"))
    joined = file_lines.join(headers, cond, "left")
    return joined.select(
        *file_lines.columns, F.col("header").isNotNull().alias("is_header")
    )


# Lines of a file that are put in order together; a large file is spread over many tasks.
PART_LINES = 1 << 16


def flagged_file_lines(lines: DataFrame, with_loads: bool = False) -> DataFrame:
    """``(source_file, line_no, value, is_header)`` for every distinct file line.

    ``with_loads`` adds ``n_loads``: how many rows of ``lines`` the file line has.

    Lines are shuffled and sorted once, by stretches of ``PART_LINES`` lines of a file. The
    file's header (line 0 of its latest load) is copied in front of each stretch, so repeated
    loads and repeated headers are both recognised in one pass over the sorted lines.
    """
    text = strip_trailing_cr("value")
    rows = lines.select(
        "source_file",
        F.floor(F.col("line_no") / PART_LINES).alias("__part"),
        "line_no",
        text.alias("value"),
        "loaded_at",
        "line_id",
    )
    latest = F.max_by(text, F.struct("loaded_at", "line_id"))
    headers = lines.where(F.col("line_no") == 0).groupBy("source_file").agg(latest.alias("value"))
    parts = lines.groupBy("source_file").agg(F.floor(F.max("line_no") / PART_LINES).alias("__last"))
    copies = headers.join(parts, "source_file").select(
        "source_file",
        F.explode(F.sequence(F.lit(0).cast("long"), "__last")).alias("__part"),
        F.lit(-1).cast("long").alias("line_no"),
        "value",
        F.lit(None).cast(lines.schema["loaded_at"].dataType).alias("loaded_at"),
        F.lit(None).cast(lines.schema["line_id"].dataType).alias("line_id"),
    )
    in_order = Window.partitionBy("source_file", "__part").orderBy(
        "line_no", F.col("loaded_at").desc(), F.col("line_id").desc()
    )
    loads = F.count("*").over(Window.partitionBy("source_file", "__part", "line_no"))
    return (
        rows.unionByName(copies)
        .select(
            "source_file",
            "line_no",
            "value",
            *([loads.alias("n_loads")] if with_loads else []),
            F.when(F.first("line_no").over(in_order) == -1, F.first("value").over(in_order)).alias("__header"),
            F.lag("line_no").over(in_order).alias("__before"),
        )
        .where((F.col("line_no") >= 0) & ~F.col("line_no").eqNullSafe(F.col("__before")))
        .select(
            "source_file",
            "line_no",
            "value",
            F.coalesce(F.col("value") == F.col("__header"), F.lit(False)).alias("is_header"),
            *(["n_loads"] if with_loads else []),
        )
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, value)`` of every distinct non-header line; blank lines included."""
    return flagged_file_lines(lines).where(~F.col("is_header")).drop("is_header")
