"""Archived trial rows against registry rows. All rows here are made up for the tests."""

from __future__ import annotations

import io
import zipfile

from tests.helpers import line_table
from trialworks.plans.archives import archived_trials, trial_overlap
from trialworks.plans.trials import clean_trials_from_lines
from trialworks.operators.relational import rows_not_in
from trialworks.schemas import TRIAL_COLUMNS

HEADER = "Id\tStudy Title"


def trial(number: int, title: str = "t", sponsor: str = "Acme", start: str = "2020-01-01") -> str:
    return f'"NCT{number:08d}\t{title}\t\t\t\t\t{sponsor}\t\t\t\t\t\t{start}\t",,,'


def archives(spark, *members: list[str]):
    rows = []
    for i, lines in enumerate(members):
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as zf:
            zf.writestr("studies.tsv", "".join(f"{line}\n" for line in [HEADER, *lines]))
        rows.append((i, f"{i}.zip", content.getvalue()))
    rows.append((99, "cut.zip", rows[0][2][:50]))
    return spark.createDataFrame(rows, "archive_id long, path string, content binary")


def both_sides(spark):
    registry = clean_trials_from_lines(
        line_table(
            spark,
            {"a.tsv": [HEADER, trial(1), trial(1), trial(2, sponsor="Acme, Inc."), trial(3), trial(5)],
             "b.tsv": [HEADER, trial(3, "new title"), trial(6, title="", sponsor="x")]},
            reloads=("a.tsv",),
        )
    )
    archived = archived_trials(
        {
            "sent": archives(spark, [trial(1), HEADER, trial(4), trial(4)], [trial(3), trial(3, "other")]),
            "resent": archives(
                spark,
                # The same rows in another spelling, and one whose text stands in another column.
                [trial(2, sponsor="Acme Inc.", start="2020-01"), trial(3, "new title"), trial(6, title="x", sponsor="")],
            ),
        }
    )
    return archived, registry


def test_rows_that_no_export_file_held(spark):
    missing = rows_not_in(*both_sides(spark), TRIAL_COLUMNS)
    assert sorted((r.archive_table, r.archive_id, r.line_no, r.id[-1]) for r in missing.collect()) == [
        ("resent", 0, 3, "6"), ("sent", 0, 3, "4"), ("sent", 0, 4, "4"), ("sent", 1, 2, "3"),
    ]
    assert missing.columns == ["archive_table", "archive_id", "line_no", *TRIAL_COLUMNS]


def test_overlap_per_study(spark):
    found = trial_overlap(*both_sides(spark)).collect()
    assert sorted((r.id[-1], *r[1:]) for r in found) == [
        ("1", 1, 2, True), ("2", 1, 1, True), ("3", 3, 2, False), ("6", 1, 1, False),
    ]
