from __future__ import annotations

from datetime import date
from decimal import Decimal

import duckdb

from trialworks.plans.penalty_history import PENALTY_RECORD_AT_START_SQL, penalty_record_at_start, record_at_start
from trialworks.schemas import ADJUSTED_AMOUNT


def test_only_earlier_penalties_count(spark):
    # Made-up companies and amounts.
    penalties = [("Acme", "2010-05-01", "$1,000"), ("Acme", "2010-05-01", "$1,000"), ("Acme", "2012-01-01", "?")]
    penalties += [("Acme", None, "$9"), ("Undated", "2010", "$5")]
    trials = [("a", "Acme", "2010-05-01"), ("b", "Acme", "2010-05-02"), ("c", "Acme", "2013-01-01"), ("d", "Acme", "2013-01")]
    trials += [("e", "Undated", "2015-01-01"), ("f", "Other", "2015-01-01"), ("g", None, "2015-01-01"), ("h", "Acme", "2013-01-01")]
    found = record_at_start(
        spark.createDataFrame(trials, "id string, sponsor string, start string"),
        spark.createDataFrame(penalties, f"parent_company string, penalty_date string, {ADJUSTED_AMOUNT} string"),
    )
    first, last, total = date(2010, 5, 1), date(2012, 1, 1), Decimal("2000.00")
    assert {r.id: tuple(r)[3:] for r in found.collect()} == {
        "a": (0, None, None, None),
        "b": (2, total, first, 1),
        "c": (3, total, last, 366),
        "h": (3, total, last, 366),
        "e": (0, None, None, None),
    }


def test_records_equal_sql(spark, small_dir):
    con = duckdb.connect()
    for table in ("trial_lines", "penalty_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{small_dir}/{table}.parquet'")
    expected = con.execute(PENALTY_RECORD_AT_START_SQL).fetchall()
    assert expected and sorted(map(tuple, penalty_record_at_start(spark, small_dir).collect())) == sorted(expected)
