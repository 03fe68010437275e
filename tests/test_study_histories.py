"""Studies under way per month, and studies that cleaning loses. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.helpers import line_table
from trialworks.plans.lost_studies import lost_studies_from_lines
from trialworks.plans.registry_history import change_feed, overdue_of, under_way_per_month
from trialworks.plans.penalty_reports import repeat_offenders_of
from trialworks.schemas import TRIAL_COLUMNS


def test_under_way_per_month(spark):
    day = dt.date
    trials = spark.createDataFrame(
        [
            (day(2020, 11, 30), day(2021, 1, 1)),
            (day(2021, 1, 5), day(2021, 1, 5)),
            (day(2021, 5, 1), day(2021, 5, 31)),
            (day(2021, 5, 2), day(2021, 5, 1)),  # ends before it starts
            (None, day(2021, 5, 1)),
            (day(2019, 5, 1), None),
        ],
        "start date, completion date",
    )
    assert [tuple(r) for r in under_way_per_month(trials).collect()] == [
        ("2020-11", 1, 1, 0), ("2020-12", 1, 0, 0), ("2021-01", 2, 1, 2), ("2021-02", 0, 0, 0),
        ("2021-03", 0, 0, 0), ("2021-04", 0, 0, 0), ("2021-05", 1, 1, 1),
    ]
    assert under_way_per_month(trials.limit(0)).collect() == []


def test_lost_studies(spark):
    header = "Id\tStudy Title"

    def whole(number: int, start: str = "2020-01-01") -> str:
        return f'"NCT{number:08d}' + "\tx" * 11 + f'\t{start}\t2021-01-01",,,'

    first, second = '"NCT00000005\tx\tx', "\tx" * 9 + '\t2020-01\t2021-01",,,'
    files = {
        "b.tsv": [header, whole(1), whole(2, "2020"), whole(2, "2020"), '"NCT00000003\tx",,,', first, second],
        "a.tsv": [header, whole(3, "20"), whole(1, "2020"), '"NCT0\tx",,,', "", whole(4, "1/2/20"), whole(5, "2020")],
        "c.tsv": [header, whole(4)],
    }
    found = lost_studies_from_lines(line_table(spark, files, reloads=("a.tsv",)))
    assert sorted(map(tuple, found.collect())) == [
        ("NCT00000002", 2, "b.tsv", 2, ["bad_start"]),
        ("NCT00000003", 2, "a.tsv", 1, ["bad_start", "short_row"]),
    ]


def test_change_feed(spark):
    day = dt.date

    def row(id, export, line, status, title=None):
        values = dict.fromkeys(TRIAL_COLUMNS) | {"id": id, "status": status, "study_title": title}
        return (f"export_date={export}", line, *[values[c] for c in TRIAL_COLUMNS], export)

    trials = spark.createDataFrame(
        [
            row("A", day(2024, 3, 5), 1, "RECRUITING", "t"),
            row("A", day(2024, 1, 5), 1, "COMPLETED"),
            row("A", day(2024, 1, 5), 2, "RECRUITING"),
            row("A", day(2024, 2, 5), 1, "RECRUITING"),
            row("A", day(2024, 4, 5), 1, "COMPLETED"),
            row("B", day(2024, 2, 5), 9, None),
            row("B", day(2024, 3, 5), 9, None),
        ],
        f"source_file string, line_no long, {', '.join(f'{c} string' for c in TRIAL_COLUMNS)}, export_date date",
    )
    feed = sorted((r.id, r.export_date.month, r.change, r.changed_columns, r.status) for r in change_feed(trials).collect())
    assert feed == [
        ("A", 1, "new", [], "RECRUITING"),
        ("A", 3, "changed", ["study_title"], "RECRUITING"),
        ("A", 4, "changed", ["study_title", "status"], "COMPLETED"),
        ("B", 2, "new", [], None),
    ]


def test_overdue(spark):
    export = dt.date(2024, 3, 5)
    rows = [
        ("A", "RECRUITING", "2024-03-04"), ("B", "RECRUITING", "2024-03-05"), ("C", "COMPLETED", "2020-01-01"),
        ("D", "Completed", "2024-02-05"), ("E", None, "2020-01-01"), ("F", "RECRUITING", "2020-02-30"), ("G", "RECRUITING", None),
    ]
    current = spark.createDataFrame(
        [(i, None, s, c, export) for i, s, c in rows], "id string, sponsor string, status string, completion string, export_date date"
    )
    assert sorted((r.id, r.days_overdue) for r in overdue_of(current).collect()) == [("A", 1), ("D", 29)]


def test_repeat_offenders(spark):
    rows = [("Acme", y, a) for y, a in [("2001", "$5"), ("2001", "$5"), ("2009", "n/a"), ("2004", ""), ("", "$1,000"), ("20101", "$1")]]
    rows += [("Acme ", "2005", "$1"), ("", "2001", "$1"), ("", "2002", "$1"), ("", "2003", "$1"), ("Two", "2001", "$1"), ("Two", "2002", "$1")]
    amount = "penalty_amount_adjusted_for_eliminating_multiple_counting"
    penalties = spark.createDataFrame(rows, f"parent_company string, penalty_year string, {amount} string")
    assert [tuple(r) for r in repeat_offenders_of(penalties).collect()] == [("Acme", 3, "2001", "2009", 6, 1011)]
