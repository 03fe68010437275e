"""Trial cleaning and the five registry reports on hand-built export lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import line_table, rows_of
from trialworks.plans.penalties import clean_penalties_from_lines
from trialworks.plans.quality_reports import blank_left_flag
from trialworks.plans.trial_reports import (
    completions_per_month_of,
    condition_items_of,
    study_count_of,
    study_type_frequency_of,
    top_conditions_of,
    top_non_pharma_sponsors_of,
)
from trialworks.plans.trials import (
    clean_trials_from_lines,
    rejected_trials_from_lines,
    typed_trials_from_clean,
)
from trialworks.operators.quality import domain_violations
from trialworks.schemas import TRIAL_COLUMNS, TRIAL_STATUSES

HEADER = '"Id\tStudy Title\tAcronym\tStatus\tConditions\tInterventions\tSponsor\tCollaborators\tEnrollment\tFunder Type\tType\tStudy Design\tStart\tCompletion",,,'

# n; width; id; status; conditions; sponsor; enrollment; type; start; completion (made-up rows).
CASES = [
    (1, 14, '"NCT00000001', "COMPLETED", "Asthma|Obesity", "North Clinic", "10.0", "INTERVENTIONAL", "2020-01", '2023-01",,,'),
    (2, 14, "NCT00000002", "RECRUITING", "Asthma", "North Clinic", "", "INTERVENTIONAL", "2021-05-17", "2023-01-31"),
    (3, 14, "NCT00000002", "COMPLETED", "Asthma|Asthma", "Zenith Labs", "n/a", "OBSERVATIONAL", "", "2023-03-02"),
    (4, 14, "NCT00000004", "COMPLETED", "Diabetes, Type 2|", "Acme, Inc.", "1,200", "INTERVENTIONAL", "2019-13", "2022-12"),
    (5, 14, "NCT00000005", "PAUSED", "", "", "5", "", "2020-02-30", '",,'),
    (6, 14, "NCT00000006", "PAUSED", "asthma", "zenith labs", "7", "EXPANDED_ACCESS", "2022-06", "2023-13"),
    (7, 14, "NCT00000007", "COMPLETED", "Gout", "North Clinic", "3", "INTERVENTIONAL", "2020", "2023-04"),
    (8, 14, "NCT00000008", "COMPLETED", "Gout", "North Clinic", "3", "INTERVENTIONAL", "2020-01", "2023-4"),
    (9, 8, "NCT00000009", "COMPLETED", "Gout", "North Clinic", "", "", "", ""),
    (10, 7, "tail of a broken line", "x", "x", "x", "", "", "", ""),
    (11, 14, "", "COMPLETED", "Gout", "North Clinic", "3", "INTERVENTIONAL", "2020-01", "2023-04"),
]


def case_line(case) -> str:
    _, width, id_, status, conditions, sponsor, enrollment, type_, start, completion = case
    fields = [id_, "x", "x", status, conditions, "x", sponsor, "x", enrollment, "x", type_, "x", start, completion]
    return "\t".join(fields[:width])


# Made-up penalty records: the first 11 fields, padded to 34 with empty fields.
PENALTY_HEADER = ",".join(f"Field{i}" for i in range(34))
PENALTY_CASES = [
    'Zenith US,Zenith Labs,"$1,000",$0,"$1,000",2019,20190307,safety,labelling,,"said ""no"", twice"',
    'Zenith EU,Zenith Labs,$5,$0,$5,2020,2020031,safety,labelling,fraud,""',
    'Acme,"Acme, Inc.",$7,$0,$7,2021,abcdefgh,pricing,rebates, ,None',
    "Orphan,,$9,$0,$9,2022,,pricing,rebates,,text",
]


@pytest.fixture(scope="module")
def trial_lines(spark):
    lines = [HEADER] + [case_line(c) for c in CASES]
    return line_table(spark, {"registry/export_date=2024-01-05/studies_00000.tsv": lines})


@pytest.fixture(scope="module")
def penalty_lines(spark):
    lines = [PENALTY_HEADER] + [c + "," * 23 for c in PENALTY_CASES]
    return line_table(spark, {"penalties/batch_00000.csv": lines})


@pytest.fixture(scope="module")
def clean(trial_lines):
    return clean_trials_from_lines(trial_lines).cache()


def test_kept_and_rejected(trial_lines, clean):
    assert sorted(r.line_no for r in clean.collect()) == [1, 2, 3, 4, 5, 6]
    rejected = rows_of(rejected_trials_from_lines(trial_lines), "line_no", "reason")
    assert rejected == [(7, "bad_start"), (8, "bad_completion"), (9, "short_row"), (10, "bad_id"), (11, "bad_id")]


def test_fields_are_cleaned(clean):
    rows = {r.line_no: r for r in clean.collect()}
    assert [rows[i].start for i in range(1, 7)] == ["2020-01-01", "2021-05-17", None, "2019-13", "2020-02-30", "2022-06-01"]
    assert rows[1].id == "NCT00000001" and rows[1].completion == "2023-01-01"
    assert rows[4].sponsor == "Acme Inc." and rows[4].conditions == "Diabetes Type 2|"
    assert rows[5].completion is None and rows[5].sponsor is None and rows[5].conditions is None


def test_no_blank_survives(clean):
    blanks = clean.where(F.array_contains(F.array(*[F.col(c) for c in clean.columns if c != "line_no"]), ""))
    assert blanks.count() == 0


def test_typed_view(clean):
    typed = {r.line_no: r for r in typed_trials_from_clean(clean).collect()}
    assert [typed[i].enrollment for i in range(1, 7)] == [10.0, None, None, 1200.0, 5.0, 7.0]
    assert typed[2].start == dt.date(2021, 5, 17)
    assert typed[4].start is None and typed[5].start is None
    assert typed[1].conditions == ["Asthma", "Obesity"]
    assert typed[5].conditions is None


def test_status_domain(clean):
    bad = domain_violations(clean, "status", TRIAL_STATUSES, null_allowed=False)
    assert rows_of(bad, "status") == [("PAUSED",), ("PAUSED",)]


def test_reports(clean, penalty_lines):
    assert study_count_of(clean).first().num_studies == 5
    assert [tuple(r) for r in study_type_frequency_of(clean).collect()] == [
        ("INTERVENTIONAL", 3), ("EXPANDED_ACCESS", 1), ("OBSERVATIONAL", 1)
    ]
    assert [tuple(r) for r in top_conditions_of(clean).collect()] == [
        ("Asthma", 4), ("", 1), ("Diabetes Type 2", 1), ("Obesity", 1), ("asthma", 1)
    ]
    penalties = clean_penalties_from_lines(penalty_lines)
    assert [tuple(r) for r in top_non_pharma_sponsors_of(clean, penalties).collect()] == [
        ("North Clinic", 2), ("Acme Inc.", 1), ("zenith labs", 1)
    ]
    normalized = top_non_pharma_sponsors_of(clean, penalties, normalize=True)
    assert [tuple(r) for r in normalized.collect()] == [("North Clinic", 2), ("zenith labs", 1)]
    assert [tuple(r) for r in completions_per_month_of(clean).collect()] == [
        ("2023-01", 2), ("2023-03", 1), ("2023-13", 1)
    ]
    assert [tuple(r) for r in completions_per_month_of(clean, status="COMPLETED").collect()] == [
        ("2023-01", 1), ("2023-03", 1)
    ]


def test_condition_items_positions(clean):
    items = rows_of(condition_items_of(clean), "line_no", "position", "condition")
    assert (4, 1, "") in items and (3, 1, "Asthma") in items
    assert not [i for i in items if i[0] == 5]


def test_repeated_loads_and_stray_headers_count_once(spark):
    lines = [HEADER, case_line(CASES[1]), HEADER, case_line(CASES[1]) + "\r", "", HEADER + "\r"]
    table = line_table(spark, {"registry/export_date=2024-02-05/studies_00000.tsv": lines},
                       reloads=("registry/export_date=2024-02-05/studies_00000.tsv",))
    clean = clean_trials_from_lines(table)
    assert sorted(r.line_no for r in clean.collect()) == [1, 3]
    assert rows_of(rejected_trials_from_lines(table), "line_no", "reason") == [(4, "bad_id")]


def test_header_of_each_file_is_its_own(spark):
    a = ["HEADER A", "HEADER B", case_line(CASES[1])]
    b = ["HEADER B", "HEADER A", case_line(CASES[2])]
    table = line_table(spark, {"registry/a.tsv": a, "registry/b.tsv": b})
    rejected = rows_of(rejected_trials_from_lines(table), "source_file", "line_no")
    assert rejected == [("registry/a.tsv", 1), ("registry/b.tsv", 1)]


def test_empty_and_header_only_inputs(spark):
    empty = line_table(spark, {})
    assert clean_trials_from_lines(empty).count() == 0
    header_only = line_table(spark, {"registry/h.tsv": [HEADER]})
    assert clean_trials_from_lines(header_only).count() == 0
    assert rejected_trials_from_lines(header_only).count() == 0


def test_blank_in_a_clean_row_is_reported(spark):
    names = ", ".join(f"{c} string" for c in TRIAL_COLUMNS)
    whole, holed = ("x",) * len(TRIAL_COLUMNS), ("x", None, "", *("x",) * (len(TRIAL_COLUMNS) - 3))
    assert not blank_left_flag(spark.createDataFrame([whole], names)).first()[0]
    assert blank_left_flag(spark.createDataFrame([whole, holed], names)).first()[0]
    assert blank_left_flag(spark.createDataFrame([], names)).first()[0] is False
