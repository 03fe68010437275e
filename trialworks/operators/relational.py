"""Anti-joins and set operations with the NULL rules the register jobs need."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.functions.text import row_digest


def not_in(left: DataFrame, col: str, right: DataFrame, right_col: str) -> DataFrame:
    """SQL ``left.col NOT IN (SELECT right_col FROM right WHERE right_col IS NOT NULL)``.

    With the NULLs of the right side removed first, NOT IN keeps a left row when its
    value is non-NULL and absent from the right, or when the right side is empty (then
    even NULL passes). The right keys are de-duplicated before the join; the check for
    an empty right side is an uncorrelated EXISTS subquery, evaluated once.
    """
    keys = right.select(F.col(right_col).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    present = left.where(F.col(col).isNotNull()).join(keys, left[col] == keys["__k"], "left_anti")
    # NULL passes NOT IN only against an empty list: an uncorrelated EXISTS, run once.
    nulls = left.where(F.col(col).isNull() & ~keys.exists())
    return present.unionByName(nulls)


def anti_join_null_safe(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Removes every left row whose ``on`` columns equal, NULL-safely, some right row.

    Duplicates of surviving left rows stay: ``[a, a, b, b, NULL] - [a, NULL] = [b, b]``.
    """
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in on]).distinct()
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in on])
    return left.join(r, cond, "left_anti")


def rows_not_in(df: DataFrame, other: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``df`` whose text columns ``cols`` equal no row of ``other``; repeated rows stay.

    NULL equals NULL. Rows meet by digest, so wide rows are compared without being join keys and
    of ``other`` only digests are shuffled.
    """
    known = other.select(row_digest(cols).alias("__digest")).distinct()
    return df.withColumn("__digest", row_digest(cols)).join(known, "__digest", "left_anti").drop("__digest")


def covered_by_key(df: DataFrame, other: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """``(key, n_rows, n_other_rows, covered)`` for each key that both tables have.

    ``covered`` tells whether every row of the key in ``df`` equals some row in ``other`` in the
    text columns ``cols``, NULL equal to NULL. Equal rows are counted before keys meet, so no
    pairs are made and a key with many rows stays spread. Rows without a key are left out.
    """
    sides = [
        side.where(F.col(key).isNotNull()).select(
            key, row_digest(cols).alias("__digest"), F.lit(n).alias("n"), F.lit(1 - n).alias("n_other")
        )
        for side, n in ((df, 1), (other, 0))
    ]
    rows = union_all(*sides).groupBy(key, "__digest").agg(F.sum("n").alias("n"), F.sum("n_other").alias("n_other"))
    return (
        rows.groupBy(key)
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("n_other").alias("n_other_rows"),
            F.bool_and((F.col("n") == 0) | (F.col("n_other") > 0)).alias("covered"),
        )
        .where((F.col("n_rows") > 0) & (F.col("n_other_rows") > 0))
    )


def subtract_rows(df: DataFrame, *others: DataFrame) -> DataFrame:
    """All copies of rows found in any of ``others`` removed (whole-row, NULL-safe)."""
    if not others:
        return df
    return anti_join_null_safe(df, union_all(*others), df.columns)


def uncovered_rows(df: DataFrame, *parts: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` that appear in none of ``parts`` (``EXCEPT DISTINCT``)."""
    if not parts:
        return df.distinct()
    return df.subtract(union_all(*parts))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenates tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def filter_equals(df: DataFrame, values: dict[str, object], negate: bool = False) -> DataFrame:
    """Keeps rows whose columns equal the given constants, NULL matching NULL.

    ``negate`` keeps the rows that differ, as SQL ``!=`` does: rows where a compared column is
    NULL are dropped.
    """
    cond: Column = reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in values.items()]
    )
    if negate:
        cond = ~reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in values.items()])
    return df.where(cond)
