"""Every query that has DuckDB SQL beside it gives the same rows as DuckDB over the same raw tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from trialworks.plans import (
    analysis,
    file_audit,
    lost_studies,
    mentions,
    penalties,
    penalty_reports,
    quality_reports,
    registry_history,
    rejoined,
    trial_reports,
    trials,
)

MODULES = [trials, penalties, trial_reports, penalty_reports, quality_reports, file_audit, registry_history, rejoined, mentions, lost_studies, analysis]
CASES = [
    (module, name[: -len("_SQL")].lower())
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL")
]
ORDERED = {
    "study_type_frequency", "top_conditions", "top_non_pharma_sponsors", "completions_per_month",
    "completed_status_per_month", "top_non_pharma_sponsors_normalized", "status_frequency",
    "completions_by_month_all_years", "top_collaborators", "penalties_per_year", "numbered_trial_lines", "trials_under_way_per_month",
}


def _cell(x):
    if x is None:
        return None
    if isinstance(x, (list, np.ndarray)):
        return tuple(_cell(v) for v in x)
    if isinstance(x, pd.Timestamp):
        x = x.to_pydatetime()
    if isinstance(x, datetime.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return x.isoformat(sep=" ")
    if isinstance(x, datetime.date):
        return datetime.datetime(x.year, x.month, x.day).isoformat(sep=" ")
    if isinstance(x, (float, decimal.Decimal)):
        f = float(x)
        return None if math.isnan(f) else round(f, 6)
    if hasattr(x, "item"):
        return _cell(x.item())
    return x


def _rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object)
    df = df.where(df.map(lambda x: not pd.api.types.is_scalar(x) or pd.notna(x)), None)
    return [tuple(_cell(v) for v in r) for r in df.itertuples(index=False)]


def _key(row):
    return tuple((v is not None, str(type(v)), v) for v in row)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in ("trial_lines", "penalty_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(small_dir, t)}.parquet'")
    return con


@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
def test_query_equals_duckdb_sql(spark, duck, small_dir, module, query):
    got = getattr(module, query)(spark, small_dir).toPandas()
    expected = duck.execute(getattr(module, f"{query.upper()}_SQL")).df()
    assert list(got.columns) == list(expected.columns)
    g, e = _rows(got), _rows(expected)
    if query in ORDERED:
        assert g == e
    else:
        assert sorted(g, key=_key) == sorted(e, key=_key)
