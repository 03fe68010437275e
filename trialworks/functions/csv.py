"""Reading one quoted CSV record per line as an array of fields, inside the JVM.

Rules: fields are split at commas; a field that starts with a double quote runs to the
next quote that is not doubled (or to the end of the line), ``""`` inside it stands for
one quote and the enclosing quotes are removed; text after the closing quote is kept;
quotes anywhere else are literal. An empty line holds no field.

The record is tokenised with one ``regexp_extract_all`` over the line with a comma put in
front: every match consumes the comma before its field, so no match is empty and an
unterminated quoted field that swallows the rest of the line leaves nothing behind. The
possessive quantifiers keep the Java regex engine linear on long descriptions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialworks.functions.text import ColumnLike, _col

# A comma, then one raw field: a quoted run plus any trailing text, or plain text up to the next comma.
_RAW_FIELD = r',("(?:[^"]++|"")*+(?:"|$)[^,]*|[^,]*)'

# A raw field that starts with a quote: inner text, then whatever follows the closing quote.
_QUOTED = r'^"((?:[^"]++|"")*+)"?([\s\S]*)$'

# A raw field whose opening quote is still open at its end.
_OPEN = r'^"(?:[^"]++|"")*+\z'


def _unquote(raw: Column) -> Column:
    inner = F.regexp_extract(raw, _QUOTED, 1)
    tail = F.regexp_extract(raw, _QUOTED, 2)
    return F.when(
        raw.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)
    ).otherwise(raw)


def raw_csv_fields(c: ColumnLike) -> Column:
    """The fields of a CSV line as they are written, quotes included; '' gives one empty field."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(_RAW_FIELD), F.lit(1))


def ends_in_open_quote(raw: ColumnLike) -> Column:
    """Whether the last of the raw fields starts with a quote that is never closed."""
    return F.element_at(_col(raw), -1).rlike(_OPEN)


def csv_fields(c: ColumnLike) -> Column:
    """The unquoted fields of a CSV line as ``array<string>``; '' gives an empty array."""
    c = _col(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.transform(raw_csv_fields(c), _unquote))
