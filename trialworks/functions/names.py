"""Matching keys for organisation names.

Two spellings of the same organisation get the same key: Unicode NFKC, case-folded,
every character that is not a letter or digit turned into a space, spaces collapsed and
trimmed, then legal-form words removed from the end repeatedly. Unicode normalisation
and full case folding have no Spark built-in, so the key is a vectorised pandas UDF: one
Arrow batch per call, with the per-name work a few string operations.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Legal-form words dropped from the end of a name key, repeatedly.
LEGAL_FORM_WORDS = frozenset(["inc", "llc", "ltd", "plc", "ag", "sa", "co", "corp", "gmbh"])


def name_key_text(name: str | None) -> str | None:
    """The matching key of one organisation name ('' when nothing is left)."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    spaced = "".join(ch if (ch.isalpha() or ch.isdigit()) else " " for ch in folded)
    words = spaced.split()
    while words and words[-1] in LEGAL_FORM_WORDS:
        words.pop()
    return " ".join(words)


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(name_key_text)


def name_key(c: Column | str) -> Column:
    """Column of matching keys of organisation names."""
    return _name_key(F.col(c) if isinstance(c, str) else c)
