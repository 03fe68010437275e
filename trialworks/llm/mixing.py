"""Mixes sources to target weights with a low-discrepancy schedule of equal-token blocks.

Every source's documents are laid end to end in a fixed shuffled order and cut into blocks
of equal token counts. A schedule of slots says which source supplies the next block: slot
``i`` maps the golden-ratio point ``frac(i * phi)`` through the sources' cumulative shares,
so any stretch of the schedule holds the sources in their target proportions. The slots of
one source are ranked, and rank ``r`` takes block ``r`` of that source, starting over when
its blocks run out.

Built from DataFrame operations only. A source holding a third of all rows is spread over
buckets for its running totals, and over its blocks in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialworks.llm.positions import BUCKETS, shuffled_bucket, with_running_total
from trialworks.llm.tables import DOCUMENT_COLUMNS, saved
from trialworks.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
BLOCK_TOKENS = 128
GOLDEN = 0.6180339887498949
# frac(2^20 * GOLDEN): splitting the slot number keeps the product exact enough for 10^12 slots
GOLDEN_HIGH = (2**20 * GOLDEN) % 1
CELLS = 1024


def source_targets(sized: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``(source, source_no, source_size, target)``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and share the total
    size by weight. No target exceeds ``max_repeats`` times its source's size; what a capped
    source leaves is shared among the others by weight until none is above its cap. That
    level is found in closed form: with sources sorted by cap per unit of weight, it is the
    highest of the levels reached after giving the first k sources their caps.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("__cap_per_weight", "source_no")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("__weight", F.col("source_no") % 3 + 1)
        .withColumn("__cap", max_repeats * F.col("source_size"))
        .withColumn("__cap_per_weight", F.col("__cap") / F.col("__weight"))
        .withColumn(
            "__level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("__cap").over(before), F.lit(0)))
            / F.sum("__weight").over(onward),
        )
        .withColumn("__level", F.max("__level").over(everything))
        .select(
            "source",
            "source_no",
            "source_size",
            F.least(F.col("__cap").cast("double"), F.col("__level") * F.col("__weight")).alias("target"),
        )
    )


def _with_blocks(targets: DataFrame, block_tokens: int, max_repeats: int) -> DataFrame:
    """Adds block length, number of blocks and the number of slots each source gets.

    Small sources have shorter blocks (a hundredth of the source), so that whole blocks meet
    their targets closely too.
    """
    size = F.col("source_size")
    return (
        targets.withColumn("block", F.greatest(F.lit(1), F.least(F.lit(block_tokens), F.floor(size / 100))))
        .withColumn("blocks", F.ceil(size / F.col("block")))
        .withColumn("slots", F.least(F.round(F.col("target") / F.col("block")).cast("long"), max_repeats * F.col("blocks")))
    )


def block_schedule(sources: DataFrame) -> DataFrame:
    """``(slot, source_no, rank)`` for every slot; ``slot`` is null for closing blocks.

    Each source gets exactly its ``slots``: points beyond are left out, and the few blocks
    for which the sequence had no point yet close the schedule.
    """
    spark = sources.sparkSession
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0)).alias("n")).first().n
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = sources.withColumn("__high", F.sum("slots").over(upto) / F.lit(max(total, 1))).withColumn(
        "__low", F.col("__high") - F.col("slots") / F.lit(max(total, 1))
    )
    # A source's stretch of [0, 1) is listed under every cell it touches, so that slots find
    # their source with an equi-join on the cell.
    in_cells = shares.where("slots > 0").select(
        "source_no",
        "slots",
        "__low",
        "__high",
        F.explode(
            F.sequence(F.floor(F.col("__low") * CELLS), F.least(F.floor(F.col("__high") * CELLS), F.lit(CELLS - 1)))
        ).alias("__cell"),
    )
    i = F.col("slot")
    point = (F.floor(i / 2**20) * GOLDEN_HIGH % 1 + i % 2**20 * GOLDEN) % 1
    points = spark.range(total).withColumnRenamed("id", "slot").withColumn("__point", point)
    drawn = (
        points.withColumn("__cell", F.floor(F.col("__point") * CELLS))
        .join(in_cells, "__cell")
        .where((F.col("__point") >= F.col("__low")) & (F.col("__point") < F.col("__high")))
        .select("slot", "source_no", "slots")
    )
    per_bucket = max(1, -(-total // BUCKETS))
    ranked = with_running_total(
        drawn, ["source_no"], F.floor(i / per_bucket), ["slot"], F.lit(1), "rank"
    ).where("rank < slots")
    found = ranked.groupBy("source_no").agg(F.count("*").alias("__found"))
    missing = (
        sources.join(found, "source_no", "left")
        .withColumn("__found", F.coalesce("__found", F.lit(0)))
        .where("__found < slots")
        .select(
            F.lit(None).cast("long").alias("slot"),
            "source_no",
            F.explode(F.sequence(F.col("__found"), F.col("slots") - 1)).alias("rank"),
        )
    )
    return ranked.select("slot", "source_no", "rank").unionByName(missing)


def mix(
    docs: DataFrame, max_repeats: int = MAX_REPEATS, block_tokens: int = BLOCK_TOKENS, seed: int = 0
) -> DataFrame:
    """``(row_id, doc_id, size, source_size, target, taken)`` for every row of ``docs``.

    ``taken`` counts the words that the mix takes from the document, repeats included; it
    never exceeds ``max_repeats`` times its size. A null or empty text has size 0 and gives
    nothing; repeated rows count each; an empty table gives an empty one. Equal input rows
    give equal results in every run.
    """
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    return _mix_sized(saved(sized, "mix-sizes"), max_repeats, block_tokens, seed)


def _mix_sized(sized: DataFrame, max_repeats: int, block_tokens: int, seed: int) -> DataFrame:
    sources = saved(_with_blocks(source_targets(sized, max_repeats), block_tokens, max_repeats), "mix-sources")
    uses = (
        block_schedule(sources)
        .join(sources.select("source_no", "blocks"), "source_no")
        .groupBy("source_no", (F.col("rank") % F.col("blocks")).alias("block_no"))
        .agg(F.count("*").alias("uses"))
    )
    numbered = sized.withColumn("row_id", F.monotonically_increasing_id()).join(
        F.broadcast(sources.select("source", "source_no", "source_size", "target", "block"))
        if sources.count() <= 10_000
        else sources.select("source", "source_no", "source_size", "target", "block"),
        sized["source"].eqNullSafe(sources["source"]),
    ).drop("source")
    placed = with_running_total(
        numbered.withColumn("__seed", F.lit(seed)),
        ["source_no"],
        shuffled_bucket("__seed", "doc_id"),
        ["doc_id", "size", "row_id"],
        F.col("size"),
        "__start",
    )
    end = F.col("__start") + F.col("size")
    in_blocks = placed.where("size > 0").select(
        "row_id",
        "source_no",
        "__start",
        end.alias("__end"),
        "block",
        F.explode(F.sequence(F.floor(F.col("__start") / F.col("block")), F.floor((end - 1) / F.col("block")))).alias(
            "block_no"
        ),
    )
    first, last = F.col("block_no") * F.col("block"), (F.col("block_no") + 1) * F.col("block")
    taken = (
        in_blocks.join(uses, ["source_no", "block_no"])
        .groupBy("row_id")
        .agg(F.sum((F.least("__end", last) - F.greatest("__start", first)) * F.col("uses")).alias("taken"))
    )
    return numbered.join(taken, "row_id", "left").select(
        "row_id",
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes from every document of the ``documents`` table."""
    return mix(read_table(spark, tables_dir, "documents")).drop("row_id")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, in the given columns.

    A document of which a part is taken counts as whole when that is half of it or more.
    Documents without words have no size to weigh and are left out.
    """
    numbered = saved(docs.withColumn("row_no", F.monotonically_increasing_id()), "mix-documents")
    # The row number stands in for the document id: ids may repeat.
    taken = mix(numbered.select(F.col("row_no").alias("doc_id"), "text", "source"))
    copies = taken.select(
        F.col("doc_id").alias("row_no"), F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("copies")
    ).where("copies > 0")
    return numbered.join(copies, "row_no").select(
        *[c for c in DOCUMENT_COLUMNS], F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    ).drop("copy")
