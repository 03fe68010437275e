"""Zipped deliveries as line tables.

Archives arrive as rows ``(archive_id, path, content, modified_at)`` with the zip bytes in
``content`` (from a parquet landing table, or from ``spark.read.format('binaryFile')``).
Unpacking needs Python's ``zipfile``, so it runs in ``mapInPandas``: each task unpacks the
archives of its own partition and yields lines in bounded batches, so an archive is never
collected anywhere and parallelism comes from the number of archives.

An archive is checked completely (every member decompressed and its CRC verified) before
any of its lines is emitted, so an archive that fails part-way contributes no lines.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.sources.tables import EXPORT_ARCHIVES, read_table

ARCHIVE_LINES_SCHEMA = (
    "archive_id bigint, path string, member string, line_no bigint, value string, is_header boolean"
)
ARCHIVE_ERRORS_SCHEMA = "archive_id bigint, path string, error string"

# Lines emitted per output batch; keeps Python worker memory flat for large members.
_BATCH_LINES = 20_000


def _open_checked(content: bytes) -> tuple[zipfile.ZipFile | None, str | None]:
    """The opened archive if every member decompresses and passes its CRC, else the error."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        bad = zf.testzip()
    except Exception as exc:  # any failure to read means the archive is unreadable
        return None, f"{type(exc).__name__}: {exc}"
    if bad is not None:
        return None, f"bad member: {bad}"
    return zf, None


def _member_lines(zf: zipfile.ZipFile, name: str) -> Iterator[str]:
    """Lines of a member: split at '\\n', one '\\r' before it removed, no row after a final break."""
    with zf.open(name) as fh:
        for raw in fh:
            if raw.endswith(b"\n"):
                raw = raw[:-1]
                if raw.endswith(b"\r"):
                    raw = raw[:-1]
            yield raw.decode("utf-8", errors="replace")


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out: dict[str, list] = {k: [] for k in ("archive_id", "path", "member", "line_no", "value", "is_header")}

    def flush() -> pd.DataFrame:
        frame = pd.DataFrame(out)
        for v in out.values():
            v.clear()
        return frame

    for batch in batches:
        for archive_id, path, content in zip(batch["archive_id"], batch["path"], batch["content"]):
            zf, _ = _open_checked(content)
            if zf is None:
                continue
            for info in zf.infolist():
                if info.is_dir():
                    continue
                header = None
                for i, line in enumerate(_member_lines(zf, info.filename)):
                    header = line if i == 0 else header
                    out["archive_id"].append(archive_id)
                    out["path"].append(path)
                    out["member"].append(info.filename)
                    out["line_no"].append(i)
                    out["value"].append(line)
                    out["is_header"].append(line == header)
                    if len(out["value"]) >= _BATCH_LINES:
                        yield flush()
    if out["value"]:
        yield flush()


def _errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for archive_id, path, content in zip(batch["archive_id"], batch["path"], batch["content"]):
            zf, err = _open_checked(content)
            if zf is None:
                rows.append((archive_id, path, err))
        yield pd.DataFrame(rows, columns=["archive_id", "path", "error"])


def flagged_archive_lines(archives: DataFrame) -> DataFrame:
    """:func:`archive_lines` with ``is_header``: the line equals the first line of its member."""
    return archives.select("archive_id", "path", "content").mapInPandas(_unpack, ARCHIVE_LINES_SCHEMA)


def archive_lines(archives: DataFrame) -> DataFrame:
    """``(archive_id, path, member, line_no, value)`` for every line of every readable archive."""
    return flagged_archive_lines(archives).drop("is_header")


def archive_errors(archives: DataFrame) -> DataFrame:
    """``(archive_id, path, error)`` for every archive that cannot be fully read."""
    return archives.select("archive_id", "path", "content").mapInPandas(_errors, ARCHIVE_ERRORS_SCHEMA)


def archives_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Zip files in a folder as archive rows; the id is a hash of the file path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return files.select(
        F.xxhash64("path").alias("archive_id"),
        "path",
        "content",
        F.col("modificationTime").alias("modified_at"),
    )


def ingest_export_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zipped deliveries unpacked into one row per text line of each archive member."""
    return archive_lines(read_table(spark, tables_dir, EXPORT_ARCHIVES))


def archive_read_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered archive that cannot be opened or fully decompressed."""
    return archive_errors(read_table(spark, tables_dir, EXPORT_ARCHIVES)).select("archive_id", "path")


def read_zipped_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every readable zip file under ``path`` (see :func:`archive_lines`)."""
    return archive_lines(archives_from_files(spark, path))
