"""Loading the raw tables that the loading jobs land as parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIAL_LINES = "trial_lines"
PENALTY_LINES = "penalty_lines"
EXPORT_ARCHIVES = "export_archives"
RESENT_ARCHIVES = "resent_archives"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one parquet table of a tables folder; filters and projections push down to the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
