"""Tables that jobs write for others to read.

A table gets a new folder under the session's shared folder and is complete before anyone
sees it: only then is it registered as a view, so a run that stops half-way leaves the view
on the table of the run before.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialworks.session import scratch_path


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts]) if "://" in root else os.path.join(root, *parts)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder and returns the table read back, with its lineage cut."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def published(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df``, then registers the written table as view ``name`` and returns it."""
    table = stored(df, name)
    table.createOrReplaceTempView(name)
    return table


def publish_split(
    rows: DataFrame, by: str, columns: dict[str, list[str]], folder: str
) -> dict[str, DataFrame]:
    """Writes ``rows`` once, each to the table that its column ``by`` names, and registers the tables.

    ``columns`` lists the columns of each table. All tables of a run appear together: the run
    writes to a folder of its own, and a marker written last makes it the current one. A run that
    stops half-way leaves no marker, so readers and views stay on the run before, and the job is
    simply repeated. Rows are counted as they are written, and a run whose tables do not hold all
    of them does not become the current one.
    """
    run = uuid.uuid4().hex
    path, written = join_path(folder, "runs", run), Observation()
    rows.observe(written, *[F.count_if(F.col(by) == name).alias(name) for name in columns]).write.partitionBy(by).parquet(path)
    stored_rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
    for name in columns:
        found, expected = stored_rows.where(F.col(by) == name).count(), written.get.get(name) or 0
        if found != expected:
            raise RuntimeError(f"{name} has {found} rows where {expected} were written")
    described = json.dumps({"schema": rows.schema.jsonValue(), "by": by, "columns": columns})
    marker = rows.sparkSession.range(1).select(
        F.lit(run).alias("run"), F.lit(described).alias("described"), F.current_timestamp().alias("published_at")
    )
    marker.write.mode("append").parquet(join_path(folder, "published"))
    tables = read_published(rows.sparkSession, folder)
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return tables


def read_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of the latest complete run that :func:`publish_split` wrote under ``folder``."""
    markers = spark.read.parquet(join_path(folder, "published"))
    latest = markers.agg(F.max_by(F.struct("run", "described"), F.struct("published_at", "run")).alias("m")).first().m
    described = json.loads(latest.described)
    schema = StructType.fromJson(described["schema"])
    rows = spark.read.schema(schema).parquet(join_path(folder, "runs", latest.run))
    return {name: rows.where(F.col(described["by"]) == name).select(*own) for name, own in described["columns"].items()}
