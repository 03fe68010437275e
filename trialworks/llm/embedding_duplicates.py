"""Groups near-duplicate embeddings by counting collisions on one-dimensional projections.

Close vectors lie close on every line they are projected on. Inside a block of vectors, each
of ``LINES`` random projections is sorted, and a window around every vector lists the others
within ``WINDOW`` of it. Pairs that meet in at least ``least_collisions()`` windows are
verified by their cosine in double precision. That count keeps 99.99 % of the pairs that are
just similar enough.

Blocks keep the work in proportion to the table: vectors of one label share a block when a
few more projections fall into the same cells. Several such tables are laid over each other,
with random offsets, so that nearly all links lie inside some block. Both numbers follow the
size of the largest label. A block of any size is worked off in parts of ``PART_ROWS``, each
against each, and what leaves a part is a row per vector, never a row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.llm.tables import saved
from trialworks.operators.graph import connected_components
from trialworks.sources.tables import read_table

SIMILARITY = 0.98
LINES = 16
WINDOW = 1.5  # in standard deviations of the distance of two linked vectors on a line
CELL = 5.0  # the same unit
BLOCK_ROWS = 500
PART_ROWS = 1000
MISSED = 1e-4


def least_collisions(lines: int = LINES, window: float = WINDOW, missed: float = MISSED) -> int:
    """The count that pairs just similar enough reach in all but ``missed`` of the cases."""
    hit = math.erf(window / math.sqrt(2))
    below = 0.0
    for n in range(lines + 1):
        below += math.comb(lines, n) * hit**n * (1 - hit) ** (lines - n)
        if below > missed:
            return n
    return lines


def block_tables(largest: int) -> tuple[int, int]:
    """``(tables, projections of each)`` for labels of up to ``largest`` vectors."""
    spread = math.sqrt(2 * (1 - SIMILARITY))
    shared = CELL * spread / (2 * math.sqrt(math.pi))  # of two unrelated vectors, per projection
    depth = max(0, round(math.log(max(largest, 1) / BLOCK_ROWS) / -math.log(shared)))
    together = (1 - math.sqrt(2 / math.pi) / CELL) ** depth
    return (math.ceil(math.log(MISSED) / math.log(1 - together)) if depth else 1), depth


def directions(length: int, n: int, seed: int) -> np.ndarray:
    return np.random.default_rng([length, seed]).standard_normal((length, n))


def _unit_rows(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(places, unit vectors)`` of the usable vectors, for each length that occurs."""
    lengths = np.array([n or 0 for n in pc.list_value_length(vectors).to_pylist()], np.int64)
    for length in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == length)
        values = vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        values = values.reshape(-1, length)
        usable = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
        values = values[usable]
        values = values / np.abs(values).max(axis=1, keepdims=True)
        yield places[usable], values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def with_cells(vectors: DataFrame, tables: int, depth: int) -> DataFrame:
    """Adds ``copy_id`` (equal for equal vectors of a label) and ``cells``, one number per table.

    Both are null for vectors that link with nothing.
    """
    width = CELL * math.sqrt(2 * (1 - SIMILARITY))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_pylist()
            copies, cells = [None] * len(batch), [None] * len(batch)
            for places, units in _unit_rows(batch.column("embedding")):
                at = units @ directions(units.shape[1], tables * depth, 1)
                shift = np.random.default_rng(2).random(tables * depth)
                found = np.floor(at / width + shift).astype(np.int64).reshape(len(units), tables, depth)
                for place, unit, own in zip(places, units, found):
                    if labels[place] is not None:
                        label = f"{labels[place]} {len(unit)}".encode()
                        copies[place] = xxhash.xxh3_128_digest(label + unit.tobytes())
                        cells[place] = [xxhash.xxh3_64_intdigest(label + c.tobytes()) >> 1 for c in own]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(copies, pa.binary()), pa.array(cells, pa.list_(pa.int64()))],
                [*batch.schema.names, "copy_id", "cells"],
            )

    given = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(describe, f"{given}, copy_id binary, cells array<long>")


def colliding(units: np.ndarray) -> np.ndarray:
    """Which pairs of rows meet in enough of the windows, as a square table."""
    n, reach = len(units), WINDOW * math.sqrt(2 * (1 - SIMILARITY))
    counts = np.zeros(n * n, np.uint8)
    for line in (units @ directions(units.shape[1], LINES, 3)).T:
        order = np.argsort(line)
        low = np.searchsorted(line[order], line - reach)
        met = np.searchsorted(line[order], line + reach, "right") - low
        first = np.repeat(low - np.cumsum(met) + met, met)
        counts[np.repeat(np.arange(n) * n, met) + order[first + np.arange(len(first))]] += 1
    return counts.reshape(n, n) >= least_collisions()


def links_of_part(part: pa.Table) -> pa.Table:
    """``(copy_id, node, n, root)`` for the vectors of two parts of a block that have links.

    ``n`` counts links found here first: not in an earlier table, nor within one part when two
    different ones meet. ``root`` is a vector of the same group.
    """
    table, low, high = (part.column(c)[0].as_py() for c in ("table", "low", "high"))
    units = np.concatenate([u for _, u in _unit_rows(part.column("embedding").combine_chunks())])
    linked = colliding(units) & (units @ units.T >= SIMILARITY)
    np.fill_diagonal(linked, False)
    if low != high:
        own = part.column("part").to_numpy()
        linked &= own[:, None] != own[None, :]
    cells = np.array(part.column("cells").to_pylist(), np.int64)
    for earlier in range(table):
        linked &= cells[:, earlier, None] != cells[None, :, earlier]
    n = linked @ part.column("weight").to_numpy()
    root = np.arange(len(units))
    while True:
        offered = np.minimum(root, np.where(linked, root, len(root)).min(axis=1, initial=len(root)))
        offered = offered[offered]
        if (offered == root).all():
            break
        root = offered
    has = pa.array(np.flatnonzero(n))
    node = part.column("node")
    return pa.table(
        {
            "copy_id": part.column("copy_id").take(has),
            "node": node.take(has),
            "n": pa.array(n[n > 0], pa.int64()),
            "root": node.take(pa.array(root[n > 0])),
        }
    )


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row ``(vec_id, embedding, label)``.

    Rows of one label are linked when their cosine is ``SIMILARITY`` or more; repeated rows are
    linked like others. Null labels and vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing, as do vectors of different lengths. A row without id
    counts as a link but names no group. An empty table gives an empty one.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    largest = vectors.where("label is not null").groupBy("label").count().agg(F.max("count").alias("n")).first().n
    tables, depth = block_tables(largest or 0)
    placed = saved(with_cells(vectors, tables, depth), "vector-cells")
    copies = saved(
        placed.where("copy_id is not null")
        .groupBy("copy_id")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("weight"),
            F.first("embedding").alias("embedding"),
            F.first("cells").alias("cells"),
        ),
        "vector-copies",
    )
    entries = copies.select("*", F.posexplode("cells").alias("table", "cell"))
    blocks = entries.groupBy("table", "cell").agg(F.count("*").alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / PART_ROWS)
    dealt = (
        entries.join(blocks, ["table", "cell"])
        .withColumn("part", F.pmod(F.xxhash64("copy_id"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .select("table", "cell", "low", "high", "part", "copy_id", "node", "weight", "embedding", "cells")
    )
    found = saved(
        dealt.groupBy("table", "cell", "low", "high").applyInArrow(
            links_of_part, "copy_id binary, node long, n long, root long"
        ),
        "vector-links",
    )
    counts = found.groupBy("copy_id").agg(F.sum("n").alias("n"))
    same = placed.join(copies.select("copy_id", "node", "weight"), "copy_id").select(
        F.col("node").alias("src"), F.col("vec_id").alias("dst")
    )
    edges = found.select(F.col("node").alias("src"), F.col("root").alias("dst")).unionByName(same)
    edges = edges.where("src != dst").distinct()
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    labels = connected_components(nodes, edges).withColumnRenamed("node", "vec_id")
    return (
        placed.select("vec_id", "copy_id")
        .join(copies.select("copy_id", "weight"), "copy_id", "left")
        .join(counts, "copy_id", "left")
        .join(labels, "vec_id", "left")
        .select(
            "vec_id",
            (F.coalesce("n", F.lit(0)) + F.coalesce(F.col("weight") - 1, F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near duplicates among the ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
