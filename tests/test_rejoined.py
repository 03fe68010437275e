"""Records split over two lines come back whole. All lines here are made up for the tests."""

from __future__ import annotations

import pytest

from tests.helpers import line_table, rows_of
from trialworks.plans import rejoined
from trialworks.schemas import PENALTY_COLUMNS

HEADER = "Id\tStudy Title"
FIRST = '"NCT00000001\tA study, of'
SECOND = ' gout\t\tRECRUITING\tGout|Pain\t\tAcme, Inc.\t\t97.0\tINDUSTRY\tINTERVENTIONAL\t\t2020-01\t2021-02-03",,,'
WHOLE = '"NCT00000002' + "\tx" * 11 + '\t2020-01\t2021-02",,,'


def test_a_split_trial_record_is_cleaned_like_others(spark):
    lines = line_table(spark, {"a.tsv": [HEADER, WHOLE, FIRST + "\r", SECOND, WHOLE]}, reloads=("a.tsv",))
    (row,) = rejoined.rejoined_trials_from_lines(lines).collect()
    assert tuple(row) == (
        "a.tsv", 2, "NCT00000001", "A study of gout", None, "RECRUITING", "Gout|Pain", None, "Acme Inc.", None,
        "97.0", "INDUSTRY", "INTERVENTIONAL", None, "2020-01-01", "2021-02-03",
    )


@pytest.mark.parametrize(
    "lines",
    [
        [FIRST, "", SECOND],  # a blank line between
        [FIRST, HEADER, SECOND],  # a header line between
        [FIRST, WHOLE, SECOND],
        [SECOND, FIRST],
        [FIRST, FIRST],
        [FIRST.replace("NCT", "NC"), SECOND],  # the whole record fails the cleaning
        [FIRST, SECOND.replace("\t97.0", "")],
    ],
)
def test_lines_that_are_no_split_trial_record(spark, lines):
    assert rejoined.rejoined_trials_from_lines(line_table(spark, {"a.tsv": [HEADER, *lines]})).collect() == []


def test_only_the_copy_next_to_the_first_piece_is_used(spark):
    files = {"a.tsv": [HEADER, FIRST, SECOND, SECOND], "b.tsv": [HEADER, FIRST, FIRST, SECOND]}
    found = rejoined.rejoined_trials_from_lines(line_table(spark, files))
    assert rows_of(found, "source_file", "line_no") == [("a.tsv", 1), ("b.tsv", 2)]


def test_pieces_meet_at_any_place_of_a_long_file(spark):
    # Line numbers around the stretches in which files are sorted.
    at = (1 << 16) - 1
    pieces = spark.createDataFrame(
        [("a", at, FIRST), ("a", at + 1, SECOND)], "source_file string, line_no long, value string"
    )
    assert rows_of(rejoined.rejoin_trial_pieces(pieces), "line_no") == [(at,)]


def _penalty(description: str, fields: int = 34) -> str:
    values = ["Acme", "Acme Group", '"$1,000"', "", "$5", "2020", "20200305", "fraud", "", "", description]
    return ",".join(values + ["x"] * (fields - len(values)))


def test_a_split_penalty_record_keeps_its_line_break(spark):
    first, second = _penalty('"said ""no"", then\npaid').split("\n")
    second = second.replace("paid", 'paid"')
    files = {
        "a.csv": ["Company,Parent", _penalty("plain"), first, second],
        "b.csv": ["Company,Parent", first, "", second],
        "c.csv": ["Company,Parent", first, first, second],
        "d.csv": ["Company,Parent", first, second + ",x"],
        "e.csv": ["Company,Parent", first, 'paid" more text,' + ",".join(["x"] * 23)],
    }
    found = rejoined.rejoined_penalties_from_lines(line_table(spark, files, reloads=("a.csv",)))
    rows = {(r.source_file, r.line_no): r for r in found.collect()}
    assert sorted(rows) == [("a.csv", 2), ("c.csv", 2), ("e.csv", 1)]
    row = rows["a.csv", 2]
    assert row.description == 'said "no", then\npaid'
    assert (row.penalty_amount, row.penalty_date, row.secondary_offense) == ("$1,000", "2020-03-05", "None")
    assert found.columns == ["source_file", "line_no", *PENALTY_COLUMNS]
    assert rows["e.csv", 1].description == 'said "no", then\npaid more text'


def test_the_written_table_is_registered_for_sql(spark, small_dir):
    table = rejoined.rejoined_trial_records(spark, small_dir)
    assert spark.table("rejoined_trial_records").count() == table.count() > 0
