"""Names found in texts, with one automaton or several."""

from __future__ import annotations

import pytest

from trialworks.operators import mentions
from trialworks.plans.mentions import company_mentions

TRIALS = "source_file string, line_no long, id string, study_title string, sponsor string, collaborators string"


@pytest.mark.parametrize("at_once", [2_000_000, 10])
def test_companies_in_titles_sponsors_and_collaborators(spark, monkeypatch, at_once):
    monkeypatch.setattr(mentions, "NAMES_AT_ONCE", at_once)
    trials = spark.createDataFrame(
        [
            ("a", 1, "N1", "Acme drug by Acme", "Acme Inc.", "Zeta|Beta Pharma"),
            ("a", 2, "N1", "MegaAcmeCorp", None, None),
            ("a", 3, "N2", "acme in lower case", "Beta  Pharma", "Béta Pharma"),
            ("a", 4, "N3", None, None, None),
            ("a", 5, "N3", "", "Beta Pharma", "Beta Pharma Europe"),
        ],
        TRIALS,
    )
    penalties = spark.createDataFrame(
        [("Acme",), ("Acme",), ("Acme, Inc.",), ('"Beta" Pharma ',), ("",), (" ,",), ("Unseen",)], "parent_company string"
    )
    found = {(r.line_no, r.company): (r.id, r.named_in) for r in company_mentions(trials, penalties).collect()}
    assert found == {
        (1, "Acme"): ("N1", ["study_title", "sponsor"]),
        (1, "Acme Inc."): ("N1", ["sponsor"]),
        (1, "Beta Pharma"): ("N1", ["collaborators"]),
        (2, "Acme"): ("N1", ["study_title"]),
        (5, "Beta Pharma"): ("N3", ["sponsor", "collaborators"]),
    }


def test_no_companies(spark):
    trials = spark.createDataFrame([("a", 1, "N1", "Acme", None, None)], TRIALS)
    none = spark.createDataFrame([("",)], "parent_company string")
    assert company_mentions(trials, none).collect() == []
