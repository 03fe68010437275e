"""Column expressions that read numbers out of register text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialworks.functions.text import ColumnLike, _col

# A decimal number: optional sign, digits with at most one point anywhere, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Money text: optional leading '$', digits with optional ',' thousands marks, optional '.' and 1-2 digits.
_MONEY = r"^\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?$"

MONEY_TYPE = "decimal(38,2)"


def safe_double(c: ColumnLike) -> Column:
    """The text as a double when all of it is a decimal number, else NULL.

    The shape is checked first so that texts Spark's cast would accept but a
    decimal reading would not ('1d', 'Infinity', '0x1p3') give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def parse_money(c: ColumnLike) -> Column:
    """A money text such as '$1,234,567.89' as ``decimal(38,2)``; anything else is NULL."""
    c = _col(c)
    digits = F.regexp_replace(c, r"[$,]", "")
    return F.when(c.rlike(_MONEY), digits.try_cast(MONEY_TYPE))
