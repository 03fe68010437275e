"""Column expressions for cleaning text fields.

All of these are built-in Spark expressions, so they run inside whole-stage codegen
(or, for the array helpers, as JVM higher-order functions) without a Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(c: ColumnLike) -> Column:
    """Removes one carriage return at the end of a line, as left by CRLF files."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_chars(c: ColumnLike, chars: str = ',"') -> Column:
    """Deletes every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def blank_to_null(c: ColumnLike) -> Column:
    """Turns exactly '' into NULL; nothing is trimmed."""
    return F.nullif(_col(c), F.lit(""))


def fill_blank(c: ColumnLike, marker: str = "None") -> Column:
    """Replaces exactly '' with a marker string; other values, NULL included, stay."""
    c = _col(c)
    return F.when(c == "", F.lit(marker)).otherwise(c)


def split_fields(c: ColumnLike, sep: str = "\t") -> Column:
    """Splits on a literal separator and keeps every empty field, trailing ones too."""
    return F.split(_col(c), re.escape(sep), -1)


def split_list(c: ColumnLike, sep: str = "|") -> Column:
    """Splits a delimited list on a literal separator, keeping empty items; NULL stays NULL."""
    return F.split(_col(c), re.escape(sep), -1)


def field_at(fields: ColumnLike, i: int) -> Column:
    """Field ``i`` (0-based) of an array, or NULL past the end."""
    return F.get(_col(fields), i)


def name_fields(fields: ColumnLike, names: list[str]) -> list[Column]:
    """Positional fields of an array as named columns (NULL past the end of a short row)."""
    return [field_at(fields, i).alias(name) for i, name in enumerate(names)]


def explode_list(c: ColumnLike, sep: str = "|", name: str = "item") -> Column:
    """One row per item of a delimited list (empty items kept); a NULL list gives no row."""
    return F.explode(split_list(c, sep)).alias(name)


def evaluate_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Adds ``expr`` as column ``name``, computed exactly once per row.

    Catalyst substitutes an aliased expression into every consumer: a filter on values
    derived from it is pushed below the projection and recomputes it for each reference
    (a split line referenced for four rules and fourteen fields is split many times).
    A one-element ``inline`` is a Generate node, which the optimizer does not inline
    through, so the expression runs once and later steps read its output column.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def year_month(c: ColumnLike) -> Column:
    """The first seven characters of a date text, e.g. '2023-05'."""
    return F.substring(_col(c), 1, 7)


def row_digest(cols: list[str]) -> Column:
    """32 bytes that stand for the values of text columns; NULL equals NULL and no text.

    Each value is hashed with its length, so moving text between columns changes the digest.
    """
    values = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in cols]
    return F.unhex(F.sha2(F.concat(*values), 256))
