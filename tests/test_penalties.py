"""Penalty cleaning and its quarantine on hand-built register lines."""

from __future__ import annotations

from tests.helpers import line_table, rows_of
from tests.test_trials import PENALTY_CASES, PENALTY_HEADER
from trialworks.operators.quality import blank_profile
from trialworks.plans.penalties import (
    clean_penalties_from_lines,
    malformed_penalty_lines_from_lines,
    parse_penalty_lines,
    penalty_records,
)
from trialworks.schemas import PENALTY_COLUMNS


def _table(spark, lines, reloads=False):
    path = "penalties/batch_00000.csv"
    return line_table(spark, {path: lines}, reloads=(path,) if reloads else ())


def test_hand_written_records(spark):
    table = _table(spark, [PENALTY_HEADER] + [c + "," * 23 for c in PENALTY_CASES])
    rows = {r.line_no: r for r in clean_penalties_from_lines(table).collect()}
    got = [(rows[i].parent_company, rows[i].penalty_date, rows[i].secondary_offense, rows[i].description) for i in range(1, 5)]
    assert got == [
        ("Zenith Labs", "2019-03-07", "None", 'said "no", twice'),
        ("Zenith Labs", "2020031", "fraud", "None"),
        ("Acme, Inc.", "abcd-ef-gh", " ", "None"),
        ("", "", "None", "text"),
    ]
    assert rows[1].penalty_amount == "$1,000" and rows[4].notes == "None" and rows[4].company == "Orphan"
    # No value is NULL; unmarked columns keep ''.
    assert all(v is not None for r in rows.values() for v in r)
    assert rows[1].level_of_government == ""


def test_malformed_lines_are_quarantined(spark):
    good = PENALTY_CASES[0] + "," * 23
    # A description broken across two lines, an over-wide line, a blank line, a CRLF line.
    broken_head = 'A,B,$1,$0,$1,2020,20200101,g,p,,"first half'
    broken_tail = 'second half",' + "," * 22
    lines = [PENALTY_HEADER + "\r", good + "\r", broken_head, broken_tail, good + ",extra,more", "", good]
    table = _table(spark, lines, reloads=True)
    assert sorted(r.line_no for r in clean_penalties_from_lines(table).collect()) == [1, 6]
    malformed = rows_of(malformed_penalty_lines_from_lines(table), "line_no", "n_fields")
    assert malformed == [(2, 11), (3, 24), (4, 36), (5, 0)]
    # Law: data lines = parsed + malformed.
    assert parse_penalty_lines(table).count() == 2 + 4


def test_blank_profile_counts_every_column(spark):
    table = _table(spark, [PENALTY_HEADER] + [c + "," * 23 for c in PENALTY_CASES])
    profile = dict(rows_of(blank_profile(penalty_records(parse_penalty_lines(table)), PENALTY_COLUMNS), "column_name", "n_blank"))
    assert len(profile) == 34
    assert profile["parent_company"] == 1 and profile["secondary_offense"] == 2 and profile["description"] == 1
    assert profile["company"] == 0 and profile["notes"] == 4


def test_empty_and_header_only(spark):
    assert clean_penalties_from_lines(_table(spark, [])).count() == 0
    header_only = _table(spark, [PENALTY_HEADER])
    assert clean_penalties_from_lines(header_only).count() == 0
    assert malformed_penalty_lines_from_lines(header_only).count() == 0


def test_every_penalty_line_reads_like_python_csv(spark, medium_dir):
    import csv

    from trialworks.functions.csv import csv_fields
    from trialworks.sources.lines import data_lines
    from trialworks.sources.tables import read_table

    lines = data_lines(read_table(spark, medium_dir, "penalty_lines"))
    rows = lines.select("value", csv_fields("value").alias("f")).collect()
    assert rows
    assert all(next(csv.reader([r.value]), []) == list(r.f) for r in rows)
