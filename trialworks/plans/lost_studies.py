"""Studies that the cleaning loses altogether: no export file holds a row of theirs that is kept.

One pass over the lines notes what became of each. The text of a line is noted only where it may
be half of a split record, so that later steps read little: first they put split records together,
then they take the lines used for that off the rejected ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.text import field_at
from trialworks.operators.relational import union_all
from trialworks.plans.rejoined import REJOINED_TRIALS_CTES, is_trial_piece, rejoin_trial_pieces
from trialworks.plans.trials import classify_lines
from trialworks.schemas import TRIAL_ID_LENGTH
from trialworks.sources.lines import data_lines
from trialworks.sources.published import stored
from trialworks.sources.tables import TRIAL_LINES, read_table


def lost_studies_from_lines(lines: DataFrame) -> DataFrame:
    """``(id, num_lines, source_file, line_no, reasons)`` per study that no clean row mentions.

    ``source_file`` and ``line_no`` are those of the study's first rejected line; ``reasons`` are
    the rules that its lines fail.
    """
    first = field_at("fields", 0)
    outcomes = stored(
        classify_lines(data_lines(lines)).select(
            "source_file",
            "line_no",
            F.when(F.length(first) == TRIAL_ID_LENGTH, first).alias("id"),
            "reason",
            F.when(is_trial_piece("value"), F.col("value")).alias("value"),
        ),
        "line-outcomes",
    )
    pieces = outcomes.where(F.col("value").isNotNull()).select("source_file", "line_no", "value")
    rejoined = stored(rejoin_trial_pieces(pieces).select("source_file", "line_no", "id"), "rejoined-lines")
    used = rejoined.select("source_file", F.explode(F.array("line_no", F.col("line_no") + 1)).alias("line_no"))
    left_over = outcomes.where("reason is not null and id is not null").join(
        used, ["source_file", "line_no"], "left_anti"
    )

    nothing = F.lit(None)
    kept = union_all(outcomes.where("reason is null").select("id"), rejoined.select("id"))
    place = F.struct("source_file", "line_no")
    known = kept.select("id", F.lit(True).alias("kept"), nothing.cast("string").alias("reason")).withColumn(
        "place", nothing.cast("struct<source_file: string, line_no: bigint>")
    )
    lost = left_over.select("id", F.lit(False).alias("kept"), "reason", place.alias("place"))
    # Kept and rejected lines are counted together, so the ids of all lines meet in one aggregate.
    return (
        known.unionByName(lost)
        .groupBy("id")
        .agg(
            F.bool_or("kept").alias("kept"),
            F.count("place").alias("num_lines"),
            F.min("place").alias("place"),
            F.array_sort(F.collect_set("reason")).alias("reasons"),
        )
        .where(~F.col("kept"))
        .select("id", "num_lines", "place.source_file", "place.line_no", "reasons")
    )


def lost_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies of the registry export that no clean or recovered row mentions."""
    return lost_studies_from_lines(read_table(spark, tables_dir, TRIAL_LINES))


LOST_STUDIES_SQL = "WITH " + REJOINED_TRIALS_CTES + """,
left_over AS (
  SELECT c.f[1] AS id, c.source_file, c.line_no, c.reason FROM classified c
  WHERE c.reason IS NOT NULL AND length(c.f[1]) = 11 AND NOT EXISTS (
    SELECT 1 FROM rejoined_trials r
    WHERE r.source_file = c.source_file AND c.line_no BETWEEN r.line_no AND r.line_no + 1)
)
SELECT id, count(*) AS num_lines, arg_min(source_file, (source_file, line_no)) AS source_file,
       arg_min(line_no, (source_file, line_no)) AS line_no, list_sort(list_distinct(list(reason))) AS reasons
FROM left_over
WHERE id NOT IN (SELECT id FROM clean_trials) AND id NOT IN (SELECT id FROM rejoined_trials)
GROUP BY id"""
