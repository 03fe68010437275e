"""Builders of small raw line tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trialworks.schemas import LINE_TABLE_SCHEMA

T0 = dt.datetime(2024, 1, 5, 3, 0, 0)


def line_table(spark: SparkSession, files: dict[str, list[str]], reloads: tuple[str, ...] = ()) -> DataFrame:
    """A raw line table: one row per line of each file; files in ``reloads`` are loaded twice."""
    rows = []
    line_id = 0
    for load in range(2):
        for path, lines in files.items():
            if load == 1 and path not in reloads:
                continue
            for no, value in enumerate(lines):
                loaded = T0 + dt.timedelta(days=load * 30, microseconds=no)
                rows.append((line_id, path, no, value, T0, loaded))
                line_id += 1
    return spark.createDataFrame(rows, LINE_TABLE_SCHEMA)


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    """Sorted tuples of the given columns, NULLs first."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is not None, x) for x in t))
