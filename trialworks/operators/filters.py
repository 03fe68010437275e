"""Row filters and orderings used across the reports, with the NULL rules spelled out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.operators.indexing import with_row_index


def filter_length(df: DataFrame, col: str, lengths: list[int]) -> DataFrame:
    """Rows whose value has one of ``lengths`` characters (code points); NULL never passes."""
    return df.where(F.length(col).isin(*lengths))


def filter_min_width(df: DataFrame, fields: str, n: int) -> DataFrame:
    """Rows whose array of fields has at least ``n`` items."""
    return df.where(F.size(fields) >= n)


def filter_null(df: DataFrame, col: str, is_null: bool = True) -> DataFrame:
    """The NULL side (or the non-NULL side) of a column."""
    return df.where(F.col(col).isNull() if is_null else F.col(col).isNotNull())


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose value contains ``text`` (case-sensitive)."""
    return df.where(F.col(col).contains(text))


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose value starts with ``prefix``; pushed to parquet scans as a string filter."""
    return df.where(F.col(col).startswith(prefix))


def sort_rows(df: DataFrame, *keys: str | Column) -> DataFrame:
    """A total sort (range-partitioned, so it runs in parallel)."""
    return df.orderBy(*keys)


def preview(df: DataFrame, n: int = 5, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows (in ``order_by`` order when given, as a top-n without a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def locate_rows(df: DataFrame, predicate: Column, keys: list[str], seq: str) -> DataFrame:
    """Rows matching ``predicate`` with their 0-based position in ``(*keys, seq)`` order."""
    return with_row_index(df, keys, seq).where(predicate)
