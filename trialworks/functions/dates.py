"""Column expressions for the date texts of the two registers.

Dates stay text in the clean tables: the registry mixes ``yyyy-MM`` and ``yyyy-MM-dd``
and the penalty register writes ``yyyyMMdd``. Only the typed view turns them into
``DateType``, and only for real calendar dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialworks.functions.text import ColumnLike, _col

# A valid year-month: year 0001-9999, month 01-12.
_YEAR_MONTH = r"^(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})-(0[1-9]|1[0-2])$"
_ISO_DAY = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def month_to_first_day(c: ColumnLike) -> Column:
    """Pads a valid ``yyyy-MM`` to ``yyyy-MM-01``; any other text, or NULL, is left alone."""
    c = _col(c)
    valid = (F.length(c) == 7) & c.rlike(_YEAR_MONTH)
    return F.when(valid, F.concat(c, F.lit("-01"))).otherwise(c)


def compact_date_to_iso(c: ColumnLike) -> Column:
    """Cuts any 8-character text 4-2-2 and joins the parts with dashes (no digit check)."""
    c = _col(c)
    return F.when(
        F.length(c) == 8,
        F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2)),
    ).otherwise(c)


def strict_iso_date(c: ColumnLike) -> Column:
    """A ``DateType`` when the text is exactly ``yyyy-MM-dd`` and a real calendar date, else NULL."""
    c = _col(c)
    shaped = (F.length(c) == 10) & c.rlike(_ISO_DAY)
    return F.when(shaped, F.try_to_date(c, "yyyy-MM-dd"))


def date_length_shape(c: ColumnLike) -> Column:
    """Classes a date text by length only: 'null', 'month' (7), 'day' (10) or 'other'."""
    c = _col(c)
    n = F.length(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(n == 7, F.lit("month"))
        .when(n == 10, F.lit("day"))
        .otherwise(F.lit("other"))
    )


def is_day_shaped(c: ColumnLike) -> Column:
    """Length 10 with '-' at characters 5 and 8 (1-based)."""
    c = _col(c)
    return (F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")


def is_invalid_date_text(c: ColumnLike) -> Column:
    """Non-NULL and neither of length 10 nor of length 7 with '-' at character 5."""
    c = _col(c)
    n = F.length(c)
    month_like = (n == 7) & (F.substring(c, 5, 1) == "-")
    return c.isNotNull() & ~((n == 10) | month_like)


def export_date_of(path: ColumnLike) -> Column:
    """The date in the ``export_date=YYYY-MM-DD`` segment of an export file path."""
    seg = F.regexp_extract(_col(path), r"export_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.try_to_date(F.nullif(seg, F.lit("")), "yyyy-MM-dd")
