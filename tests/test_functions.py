"""Column functions on hand-built values, including a property test of the CSV reader."""

from __future__ import annotations

import csv
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trialworks.functions.csv import csv_fields
from trialworks.functions.dates import (
    compact_date_to_iso,
    date_length_shape,
    export_date_of,
    is_day_shaped,
    is_invalid_date_text,
    month_to_first_day,
    strict_iso_date,
)
from trialworks.functions.names import name_key_text
from trialworks.functions.numbers import parse_money, safe_double
from trialworks.functions.text import blank_to_null, fill_blank, split_list, strip_chars, strip_trailing_cr


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_strip_trailing_cr_removes_one(spark):
    assert _apply(spark, strip_trailing_cr, ["a\r", "a\r\r", "a", "", "\r", None]) == ["a", "a\r", "a", "", "", None]


def test_strip_chars_and_blanks(spark):
    assert _apply(spark, strip_chars, ['"Acme, Inc."', "x", ""]) == ["Acme Inc.", "x", ""]
    assert _apply(spark, blank_to_null, ["", " ", "a", None]) == [None, " ", "a", None]
    assert _apply(spark, fill_blank, ["", " ", "None", None]) == ["None", " ", "None", None]


def test_split_list_keeps_empty_items(spark):
    assert _apply(spark, split_list, ["a|b", "a||", "", None]) == [["a", "b"], ["a", "", ""], [""], None]


def test_month_to_first_day(spark):
    values = ["2020-01", "2019-13", "0000-05", "0001-12", "2020", "2021-05-17", "2023-4", None, "abcd-01"]
    expected = ["2020-01-01", "2019-13", "0000-05", "0001-12-01", "2020", "2021-05-17", "2023-4", None, "abcd-01"]
    assert _apply(spark, month_to_first_day, values) == expected


def test_compact_date_to_iso(spark):
    values = ["20190307", "2020031", "abcdefgh", "", "2019-03-07", None]
    expected = ["2019-03-07", "2020031", "abcd-ef-gh", "", "2019-03-07", None]
    assert _apply(spark, compact_date_to_iso, values) == expected


def test_strict_iso_date(spark):
    import datetime as dt

    values = ["2020-02-29", "2020-02-30", "2019-13-01", "2020", "2020-01-01T00:00", "0000-01-01", " 2020-01-01", None]
    expected = [dt.date(2020, 2, 29), None, None, None, None, None, None, None]
    assert _apply(spark, strict_iso_date, values) == expected


def test_date_shapes_and_format_checks(spark):
    values = [None, "2020-01", "2020-01-01", "2020", "2020/01/01", "2020-1-01x"]
    assert _apply(spark, date_length_shape, values) == ["null", "month", "day", "other", "day", "day"]
    assert _apply(spark, is_day_shaped, values) == [None, False, True, False, False, False]
    assert _apply(spark, is_invalid_date_text, values) == [False, False, False, True, False, False]


def test_export_date_of(spark):
    import datetime as dt

    got = _apply(spark, export_date_of, ["registry/export_date=2023-01-05/studies_00000.tsv", "other.tsv"])
    assert got == [dt.date(2023, 1, 5), None]


def test_safe_double(spark):
    values = ["97.0", "1200", "-1.0", "n/a", "", "1e3", "1d", "Infinity", ".5", "-5.", ".", "1.2.3", None]
    expected = [97.0, 1200.0, -1.0, None, None, 1000.0, None, None, 0.5, -5.0, None, None, None]
    assert _apply(spark, safe_double, values) == expected


def test_parse_money(spark):
    values = ["$1,234,567", "$0", "1,000.5", "$12.34", "None", "", " $5", "$1,23", "$-5", "$5.123"]
    D = decimal.Decimal
    expected = [D("1234567.00"), D("0.00"), D("1000.50"), D("12.34"), None, None, None, None, None, None]
    assert _apply(spark, parse_money, values) == expected


# Made-up CSV lines for the test: commas, doubled quotes, text after a closing quote.
CSV_CASES = [
    'a,b,c',
    '"a,b",c',
    'a,"said ""no"", twice",""',
    '"abc"def,g',
    '"abc"de"f,x',
    '"unterminated, to the end',
    'ab"c,d',
    ',',
    ',a,',
    '"""a"""',
    '"a""',
]


def test_csv_fields_matches_python_csv(spark):
    got = _apply(spark, csv_fields, CSV_CASES + [""])
    expected = [next(csv.reader([line])) for line in CSV_CASES] + [[]]
    assert got == expected


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"xé', max_size=12), min_size=1, max_size=6))
def test_csv_fields_property(spark, fields):
    line = ",".join(fields)
    expected = next(csv.reader([line]), [])
    assert _apply(spark, csv_fields, [line]) == [expected]


def test_name_key_text():
    assert name_key_text("Acme, Inc.") == "acme"
    assert name_key_text("ACME INC") == "acme"
    assert name_key_text("Zenith Labs GmbH Co") == "zenith labs"
    assert name_key_text("Straße Pharma AG") == "strasse pharma"
    assert name_key_text("ＡＢＣ Ltd.") == "abc"
    assert name_key_text("Inc.") == ""
    assert name_key_text(None) is None
