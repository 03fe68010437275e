"""Counting operators: frequencies, top-k, distinct counts and whole-table flags.

Every operator is a grouped or global aggregate, planned as a partial (map-side)
aggregate, one exchange on the grouping keys and a final aggregate. A hot key such as
a sponsor holding a tenth of all rows is therefore reduced to one row per task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequency(df: DataFrame, *keys: str | Column, name: str = "frequency") -> DataFrame:
    """Rows per distinct value of ``keys`` (NULL forms its own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, k: int, by: str, tie_break: str, descending: bool = True) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``tie_break`` ascending.

    ``orderBy().limit()`` is planned as ``TakeOrderedAndProject``: each task keeps its
    own top ``k`` and only those reach the final merge, so there is no full sort.
    """
    order = F.col(by).desc() if descending else F.col(by).asc()
    return df.orderBy(order, F.col(tie_break).asc()).limit(k)


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_count(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row with the exact number of distinct non-NULL values of ``col``."""
    return df.agg(F.count_distinct(F.col(col)).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct non-NULL values of ``col``."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def all_rows(predicate: Column) -> Column:
    """Aggregate: every row passes; true on no rows, and a NULL predicate counts as false."""
    return F.coalesce(F.bool_and(F.coalesce(predicate, F.lit(False))), F.lit(True))


def any_row(predicate: Column) -> Column:
    """Aggregate: some row passes; false on no rows."""
    return F.coalesce(F.bool_or(F.coalesce(predicate, F.lit(False))), F.lit(False))
