"""The registry over time: each monthly export re-lists studies, often with a new status.

A study's *version* at an export date is its clean row in that export with the greatest
``(source_file, line_no)``. Picking versions is a top-1 per key by value (``row_number``
over a window, which Spark cuts to one row per key in every task before the shuffle), so
exports can be applied in any load order and a late load of an old export never replaces
a newer version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialworks.functions.dates import export_date_of, strict_iso_date
from trialworks.plans.trials import TRIAL_CTES, clean_trials, typed_trials_from_clean
from trialworks.sources.published import published
from trialworks.sources.tables import TRIAL_LINES, read_table
from trialworks.schemas import TRIAL_COLUMNS

_ROW = TRIAL_COLUMNS[1:] + ["export_date", "source_file", "line_no"]


def with_export_date(trials: DataFrame) -> DataFrame:
    """Adds the date of the ``export_date=YYYY-MM-DD`` path segment."""
    return trials.withColumn("export_date", export_date_of("source_file"))


def latest_versions(rows: DataFrame, *keys: str) -> DataFrame:
    """The row with the greatest (export_date, source_file, line_no) per ``keys``."""
    newest_first = Window.partitionBy(*keys).orderBy(
        F.col("export_date").desc(), F.col("source_file").desc(), F.col("line_no").desc()
    )
    ranked = rows.withColumn("__rank", F.row_number().over(newest_first))
    return ranked.where(F.col("__rank") == 1).drop("__rank")


def merge_current(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merges newly cleaned rows (with export_date) into a current table keyed by id.

    New ids are inserted and older versions replaced. Because the newest version wins by
    value and not by arrival, merging the same rows twice or in another order gives the
    same table.
    """
    rows = updates.select("id", *_ROW)
    if current is not None:
        rows = rows.unionByName(current.select("id", *_ROW))
    return latest_versions(rows.where(F.col("id").isNotNull()), "id").select("id", *_ROW)


def current_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each study id, its clean row from the latest export that lists it."""
    return merge_current(None, with_export_date(clean_trials(spark, tables_dir))).select(
        *TRIAL_COLUMNS, "export_date", "source_file", "line_no"
    )


def trial_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a study's status between its consecutive export versions.

    The window runs over one row per (id, export date), so a study has at most one row
    per export and no partition grows with the data volume.
    """
    rows = with_export_date(clean_trials(spark, tables_dir)).where(F.col("id").isNotNull())
    versions = latest_versions(
        rows.select("id", "export_date", "source_file", "line_no", "status"), "id", "export_date"
    )
    w = Window.partitionBy("id").orderBy("export_date")
    paired = versions.select(
        "id",
        F.lag("export_date").over(w).alias("from_export_date"),
        F.col("export_date").alias("to_export_date"),
        F.lag("status").over(w).alias("old_status"),
        F.col("status").alias("new_status"),
    )
    return paired.where(
        F.col("from_export_date").isNotNull() & ~F.col("old_status").eqNullSafe(F.col("new_status"))
    )


# --- DuckDB SQL over the raw tables, stating what each query returns ----------------------

_VERSIONS = "WITH " + TRIAL_CTES + """,
dated AS (
  SELECT *, CAST(regexp_extract(source_file, 'export_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS export_date
  FROM clean_trials
)
"""

CURRENT_TRIALS_SQL = _VERSIONS + """
SELECT id, study_title, acronym, status, conditions, interventions, sponsor, collaborators, enrollment,
       funder_type, type, study_design, start, completion, export_date, source_file, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY export_date DESC, source_file DESC, line_no DESC) AS rn
      FROM dated WHERE id IS NOT NULL)
WHERE rn = 1"""

TRIAL_STATUS_CHANGES_SQL = _VERSIONS + """,
versions AS (
  SELECT id, export_date, status FROM (
    SELECT *, row_number() OVER (PARTITION BY id, export_date ORDER BY source_file DESC, line_no DESC) AS rn
    FROM dated WHERE id IS NOT NULL)
  WHERE rn = 1
),
paired AS (
  SELECT id, lag(export_date) OVER w AS from_export_date, export_date AS to_export_date,
         lag(status) OVER w AS old_status, status AS new_status
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY export_date)
)
SELECT * FROM paired WHERE from_export_date IS NOT NULL AND old_status IS DISTINCT FROM new_status"""


def late_export_impact(spark: SparkSession, tables_dir: str, threshold_hours: float = 7 * 24) -> DataFrame:
    """Current registry rows whose version comes from an export file first loaded late.

    A file's lag is taken from its first load (line 0 rows); the per-file table is one row
    per export file, joined to the one-row-per-id current table.
    """
    current = current_trials(spark, tables_dir)
    first_loads = (
        read_table(spark, tables_dir, TRIAL_LINES)
        .where(F.col("line_no") == 0)
        .groupBy(F.col("source_file").alias("__file"))
        .agg(F.min_by(F.struct("loaded_at", "file_modified"), F.col("loaded_at")).alias("__first"))
    )
    lag = (F.unix_micros("__first.loaded_at") - F.unix_micros("__first.file_modified")) / F.lit(3_600_000_000.0)
    late = first_loads.select("__file", lag.alias("lag_hours")).where(F.col("lag_hours") > F.lit(float(threshold_hours)))
    return current.join(late, current["source_file"] == late["__file"], "inner").select(
        "id", "status", "export_date", "source_file", "line_no", "lag_hours"
    )


LATE_EXPORT_IMPACT_SQL = CURRENT_TRIALS_SQL.replace(
    "SELECT id, study_title", "SELECT c.id, c.status, c.export_date, c.source_file, c.line_no, l.lag_hours\nFROM (SELECT id, study_title", 1
) + """) c
JOIN (SELECT source_file AS f,
             (epoch_us(arg_min(loaded_at, loaded_at)) - epoch_us(arg_min(file_modified, loaded_at))) / 3600000000.0 AS lag_hours
      FROM trial_lines WHERE line_no = 0 GROUP BY source_file) l
  ON l.f = c.source_file AND l.lag_hours > 168"""


def under_way_per_month(trials: DataFrame) -> DataFrame:
    """``(month, num_under_way, num_started, num_ended)`` from typed trials, in month order.

    Studies are counted by their start and end alone, never month by month: a study under way for
    years costs two counts. Studies without both dates, or that end before they start, do not
    count. Each month from the first to the last has a row.
    """
    start, end = ((F.year(c) * 12 + F.month(c) - 1).alias("at") for c in ("start", "completion"))
    events = trials.where(F.col("completion") >= F.col("start")).select(
        F.inline(
            F.array(
                F.struct(start, F.lit(1).alias("started"), F.lit(0).alias("ended")),
                F.struct(end, F.lit(0).alias("started"), F.lit(1).alias("ended")),
            )
        )
    )
    months = events.groupBy("at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    # One row per month: at most 120,000, however many studies there are.
    in_order = Window.orderBy("at")
    open_after = F.sum(F.col("started") - F.col("ended")).over(in_order)
    spans = months.select("*", open_after.alias("open_after"), F.lead("at").over(in_order).alias("next"))
    filled = spans.withColumn("month_at", F.explode(F.sequence("at", F.coalesce(F.col("next") - 1, F.col("at")))))
    own = F.col("month_at") == F.col("at")
    num_ended = F.when(own, F.col("ended")).otherwise(0)
    return filled.select(
        F.format_string("%04d-%02d", F.expr("month_at div 12"), F.expr("month_at % 12 + 1")).alias("month"),
        (F.col("open_after") + num_ended).alias("num_under_way"),
        F.when(own, F.col("started")).otherwise(0).alias("num_started"),
        num_ended.alias("num_ended"),
    ).orderBy("month")


def trials_under_way_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The studies under way in each month, by the latest row of each study."""
    return under_way_per_month(typed_trials_from_clean(current_trials(spark, tables_dir)))


TRIALS_UNDER_WAY_PER_MONTH_SQL = "WITH current_trials AS (" + CURRENT_TRIALS_SQL + """),
dated_trials AS (
  SELECT date_trunc('month', s) AS first_month, date_trunc('month', e) AS last_month
  FROM (SELECT CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(start AS DATE) END AS s,
               CASE WHEN regexp_full_match(completion, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(completion AS DATE) END AS e FROM current_trials)
  WHERE e >= s
),
months AS (
  SELECT unnest(generate_series(min(first_month), max(last_month), INTERVAL 1 MONTH)) AS m FROM dated_trials
)
SELECT strftime(m, '%Y-%m') AS month, count(*) AS num_under_way,
       count(*) FILTER (first_month = m) AS num_started, count(*) FILTER (last_month = m) AS num_ended
FROM months JOIN dated_trials ON m BETWEEN first_month AND last_month GROUP BY m ORDER BY m"""


def change_feed(trials: DataFrame) -> DataFrame:
    """Each version of a study that is its first or differs from the one before; see the module.

    ``trials`` are clean rows with ``export_date``. ``changed_columns`` names what differs, NULL
    equal to NULL; it is empty for a study's first version.
    """
    compared = TRIAL_COLUMNS[1:]
    versions = latest_versions(trials.where(F.col("id").isNotNull()), "id", "export_date")
    in_order = Window.partitionBy("id").orderBy("export_date")
    paired = versions.select(
        "id", "export_date", *compared, F.lag(F.struct(*compared)).over(in_order).alias("before")
    )
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in compared]
    is_new = F.col("before").isNull()
    changed = F.when(is_new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    return (
        paired.select(
            "id",
            "export_date",
            F.when(is_new, F.lit("new")).otherwise(F.lit("changed")).alias("change"),
            changed.alias("changed_columns"),
            *compared,
        )
        .where((F.col("change") == "new") | (F.size("changed_columns") > 0))
    )


def trial_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and changed studies, export by export, written as a table."""
    return published(change_feed(with_export_date(clean_trials(spark, tables_dir))), "trial_change_feed")


_PREVIOUS = ", ".join(f"lag({c}) OVER w AS before_{c}" for c in TRIAL_COLUMNS[1:])
_DIFFERING = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM before_{c} THEN '{c}' END" for c in TRIAL_COLUMNS[1:])

TRIAL_CHANGE_FEED_SQL = _VERSIONS + f""",
versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, export_date ORDER BY source_file DESC, line_no DESC) AS rn
    FROM dated WHERE id IS NOT NULL)
  WHERE rn = 1
),
paired AS (
  SELECT *, row_number() OVER w AS version, {_PREVIOUS}
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY export_date)
),
compared AS (
  SELECT *, CASE WHEN version = 1 THEN [] ELSE list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) END AS changed_columns
  FROM paired
)
SELECT id, export_date, CASE WHEN version = 1 THEN 'new' ELSE 'changed' END AS change, changed_columns,
       {", ".join(TRIAL_COLUMNS[1:])}
FROM compared WHERE version = 1 OR len(changed_columns) > 0"""

# Statuses of a study that is over.
FINAL_STATUSES = ["COMPLETED", "TERMINATED", "WITHDRAWN"]


def overdue_of(current: DataFrame, final_statuses: list[str] | None = None) -> DataFrame:
    """Current rows whose completion lies before their export although their status is not final."""
    completion = strict_iso_date("completion")
    overdue = F.date_diff("export_date", completion)
    running = ~F.col("status").isin(final_statuses or FINAL_STATUSES)
    return current.where(running & (overdue > 0)).select(
        "id", "sponsor", "status", completion.alias("completion"), "export_date", overdue.alias("days_overdue")
    )


def overdue_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies that should be over by now but are not reported as ended."""
    return overdue_of(current_trials(spark, tables_dir))


OVERDUE_TRIALS_SQL = "WITH current_trials AS (" + CURRENT_TRIALS_SQL + """)
SELECT id, sponsor, status, done AS completion, export_date, CAST(export_date - done AS INTEGER) AS days_overdue
FROM (SELECT *, CASE WHEN regexp_full_match(completion, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(completion AS DATE) END AS done
      FROM current_trials)
WHERE done < export_date AND status NOT IN ('COMPLETED', 'TERMINATED', 'WITHDRAWN')"""
