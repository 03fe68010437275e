"""Data-quality operators that return DataFrames instead of printing.

Profiles over many columns are computed in one pass: a single global aggregate with one
conditional count per (column, class), then unpivoted into rows with ``inline``. Every
class is listed, with 0 when it never occurs, without any join against a class list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.functions.dates import date_length_shape, is_day_shaped, is_invalid_date_text
from trialworks.functions.text import fill_blank


def counts_as_rows(df: DataFrame, counts: dict[tuple[str, ...], Column], names: list[str], n: str = "n") -> DataFrame:
    """One aggregate pass computing every count, returned as rows ``(*names, n)``.

    ``counts`` maps a row label (a tuple of strings, one per name) to a boolean column;
    each label becomes one output row holding the number of rows where it is true.
    """
    aliases = {label: f"__c{i}" for i, label in enumerate(counts)}
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(aliases[label]) for label, cond in counts.items()])
    rows = F.array(
        *[
            F.struct(*[F.lit(v).alias(k) for k, v in zip(names, label)], F.col(alias).cast("bigint").alias(n))
            for label, alias in aliases.items()
        ]
    )
    return agg.select(F.inline(rows))


def blank_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, n_blank)``: rows whose value is exactly '' per column, zeros listed."""
    return counts_as_rows(df, {(c,): F.col(c) == "" for c in cols}, ["column_name"], "n_blank")


def rows_with_blanks(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with any field exactly '' among ``cols`` (NULL is not blank)."""
    return df.where(F.array_contains(F.array(*[F.col(c) for c in cols]), ""))


def domain_violations(df: DataFrame, col: str, allowed: list[str], null_allowed: bool) -> DataFrame:
    """Rows whose value is outside ``allowed`` (exact text), NULL allowed or not."""
    c = F.col(col)
    outside = ~c.isin(*allowed)
    cond = (c.isNotNull() & outside) if null_allowed else (c.isNull() | outside)
    return df.where(cond)


def invalid_lengths(df: DataFrame, col: str, length: int) -> DataFrame:
    """Rows whose value is NULL or does not have exactly ``length`` characters."""
    return df.where(~F.length(col).eqNullSafe(length))


DATE_SHAPES = ["null", "month", "day", "other"]


def date_shape_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, shape, n)``: date texts classed by length, every (column, shape) listed."""
    counts = {(c, shape): date_length_shape(c) == shape for c in cols for shape in DATE_SHAPES}
    return counts_as_rows(df, counts, ["column_name", "shape"])


def date_format_check(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, n_day_shaped, n_invalid, n_null)`` per date column, in one pass."""
    aggs = []
    for c in cols:
        aggs += [
            F.count_if(is_day_shaped(c)).alias(f"{c}__day"),
            F.count_if(is_invalid_date_text(c)).alias(f"{c}__invalid"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__day").alias("n_day_shaped"),
                F.col(f"{c}__invalid").alias("n_invalid"),
                F.col(f"{c}__null").alias("n_null"),
            )
            for c in cols
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def fill_audit(df: DataFrame, cols: list[str], marker: str) -> DataFrame:
    """``(column_name, n_before, n_after, n_none_after)``: blanks before and after marking
    them with ``marker``, and marker values after, per column, in one pass."""
    aggs = []
    for c in cols:
        filled = fill_blank(c, marker)
        aggs += [
            F.count_if(F.col(c) == "").alias(f"{c}__b"),
            F.count_if(filled == "").alias(f"{c}__a"),
            F.count_if(filled == marker).alias(f"{c}__n"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__b").alias("n_before"),
                F.col(f"{c}__a").alias("n_after"),
                F.col(f"{c}__n").alias("n_none_after"),
            )
            for c in cols
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def reconcile_counts(df: DataFrame, stages: dict[str, Column], loaded: DataFrame | None = None) -> DataFrame:
    """``(stage, n)``: the rows of ``df`` in each stage, every stage listed, in one pass;
    ``loaded`` optionally adds a first 'loaded' stage counting the raw rows."""
    rows = counts_as_rows(df, {(name,): cond for name, cond in stages.items()}, ["stage"])
    if loaded is None:
        return rows
    raw = loaded.agg(F.count(F.lit(1)).alias("n")).select(F.lit("loaded").alias("stage"), "n")
    return raw.unionByName(rows)
