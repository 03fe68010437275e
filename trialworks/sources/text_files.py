"""Export text files read from storage as numbered lines.

``spark.read.text`` splits large files into blocks read in parallel and ends lines at
``\\n``, ``\\r\\n`` or ``\\r``, but it does not report line numbers. They are recovered
exactly: rows of one block arrive consecutively in one partition, so
``monotonically_increasing_id`` numbers them in file order; the count of each block is
aggregated per (file, block start), and a running sum over the blocks of a file (one row
per block, a table of the size of the task count) gives each block's first line number.
"""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _root_path(root: str) -> str:
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else os.path.abspath(root)
    return unquote(path).rstrip("/") + "/"


def read_text_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``(source_file, line_no, value)`` for every physical line of every file under ``root``.

    ``source_file`` is the path relative to ``root``; ``line_no`` is 0-based in the file;
    line breaks are not part of ``value`` and empty lines are ''.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(root).select(
        "value",
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    blocks = raw.groupBy("__path", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")
    )
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("__path").alias("__bpath"),
        F.col("__block").alias("__bblock"),
        "__first",
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"),
    )
    joined = raw.join(
        offsets, (raw["__path"] == offsets["__bpath"]) & (raw["__block"] == offsets["__bblock"]), "inner"
    )
    # Compare path parts only: the scan reports qualified URIs (scheme and authority).
    root_path = _root_path(root)
    path_part = F.regexp_replace(F.url_decode(F.col("__path")), r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    relative = F.when(
        path_part.startswith(root_path), F.substring(path_part, len(root_path) + 1, 1 << 30)
    ).otherwise(path_part)
    return joined.select(
        relative.alias("source_file"),
        (F.col("__off") + F.col("__mid") - F.col("__first")).cast("bigint").alias("line_no"),
        "value",
    )
