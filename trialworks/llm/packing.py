"""Packs tokenised documents into training sequences of fixed length without padding.

Documents are cut into whole windows, one piece that is a multiple of ``UNIT`` tokens, and a
tail shorter than that. A window can be filled exactly by few kinds of length combinations
(up to ``DEPTH`` pieces); non-negative least squares finds how often to use each so that
together they use up the histogram of lengths. Repeat counts are rounded down to what the
histogram holds. The pieces left over and the tails are laid end to end and cut at window
borders; the last, partial window is cut into sequences whose lengths are powers of two.

The histogram has ``window / UNIT`` rows whatever the corpus holds, so solving it takes the
same moment on the Spark driver at every scale. Everything per document runs on executors.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.llm.positions import shuffled_bucket, with_running_total
from trialworks.llm.pretokens import PATTERN, read_vocabulary, stretches
from trialworks.llm.tables import saved
from trialworks.sources.tables import read_table

WINDOW = 2048
UNIT = 32
DEPTH = 3
END_OF_TEXT = 1
END_MARK = "<|endoftext|>"


def id_type(pieces: Sequence[bytes]) -> str:
    """Array code for token ids: 16 bits where the vocabulary and its end mark fit, else 32."""
    return "H" if len(pieces) < 1 << 16 else "I"


@lru_cache(maxsize=2)
def _encoding(pieces: tuple[bytes, ...]) -> tiktoken.Encoding:
    ranks = {piece: i for i, piece in enumerate(pieces)}
    return tiktoken.Encoding(
        "corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_MARK: len(pieces)}
    )


def tokenise(docs: DataFrame, pieces: Sequence[bytes], end: int = END_OF_TEXT) -> DataFrame:
    """``(doc_id, n_tokens, ids)``: packed token ids of every whole text, closed by id ``end``."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(pieces))
    kind = id_type(pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part, counts, packed = batch.slice(start, 256), [], []
                for text in part.column("text"):
                    ids = array(kind)
                    for stretch in stretches(text.as_py() or ""):
                        marked = END_MARK in stretch
                        ids.extend(
                            encoding.encode(stretch, allowed_special="all")
                            if marked
                            else encoding.encode_ordinary(stretch)
                        )
                    ids.append(end)
                    counts.append(len(ids))
                    packed.append(ids.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(packed, pa.binary())],
                    ["doc_id", "n_tokens", "ids"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, n_tokens long, ids binary")


def combinations(units: int, depth: int = DEPTH, largest: int | None = None) -> list[tuple[int, ...]]:
    """All ways to write ``units`` as a sum of up to ``depth`` lengths, longest first."""
    largest = min(units, largest or units)
    if depth == 1:
        return [(units,)] if units <= largest else []
    found = [(units,)] if units <= largest else []
    for first in range(min(largest, units - 1), 0, -1):
        found += [(first, *rest) for rest in combinations(units - first, depth - 1, first)]
    return found


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 1000) -> np.ndarray:
    """``x >= 0`` with the smallest ``|a x - b|``, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(steps):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        free[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (best <= 1e-12)
            if not low.any():
                x = best
                break
            # Go towards the unconstrained solution as far as all counts stay positive.
            step = (x[low] / np.maximum(x[low] - best[low], 1e-300)).min()
            x = x + step * (best - x)
            free &= x > 1e-12
            x[~free] = 0
            if not free.any():
                break
    return x


def plan_windows(histogram: dict[int, int], units: int, depth: int = DEPTH) -> list[tuple[int, int, int, int, int]]:
    """Which pieces share a window: rows ``(length, from_rank, to_rank, first_sequence, offset)``.

    Lengths and offsets are in units. The pieces of a length are ranked; those with ranks in
    ``[from_rank, to_rank)`` go to consecutive sequences from ``first_sequence``.
    """
    kinds = combinations(units, depth)
    a = np.array([[kind.count(length) for kind in kinds] for length in range(1, units + 1)], float)
    b = np.array([histogram.get(length, 0) for length in range(1, units + 1)], float)
    repeats = non_negative_least_squares(a, b)
    used, sequence, plan = dict.fromkeys(range(1, units + 1), 0), 0, []
    for i in np.argsort(-repeats, kind="stable"):
        kind = kinds[i]
        left = min((histogram.get(n, 0) - used[n]) // kind.count(n) for n in kind)
        times, offset = min(int(np.floor(repeats[i] + 1e-6)), left), 0
        if times <= 0:
            continue
        for length in kind:
            plan.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return plan


def _pieces(tokens: DataFrame, window: int, unit: int) -> DataFrame:
    """``(row_id, start, length)``: whole windows, a multiple of ``unit``, and a tail."""
    n = F.col("n_tokens")
    rest = n % window
    windows = F.transform(
        F.sequence(F.lit(0).cast("long"), F.floor(n / window)),
        lambda i: F.struct(
            (i * window).alias("start"),
            F.when((i + 1) * window <= n, F.lit(window).cast("long")).otherwise(rest - rest % unit).alias("length"),
        ),
    )
    tail = F.array(F.struct((n - rest % unit).alias("start"), (rest % unit).alias("length")))
    return tokens.select("row_id", F.inline(F.filter(F.concat(windows, tail), lambda p: p["length"] > 0)))


def _cut_at_borders(line: DataFrame, total: int, window: int, first_sequence: int) -> DataFrame:
    """Pieces laid end to end (``at`` is where each begins) cut at the borders of sequences."""
    whole = total // window * window
    borders = [whole]
    for power in range(window.bit_length() - 1, -1, -1):
        if (total - whole) >> power & 1:
            borders.append(borders[-1] + (1 << power))
    fixed = F.array(*[F.lit(b).cast("long") for b in borders])
    at, end = F.col("at"), F.col("at") + F.col("length")
    next_window = F.least((F.floor(at / window) + 1) * window, F.lit(whole).cast("long"))
    inner = F.filter(F.array_union(F.array(next_window), fixed), lambda b: (b > at) & (b < end))
    starts = F.array_sort(F.concat(F.array(at), inner))
    cut = line.select("row_id", "start", "at", "length", starts.alias("starts")).select(
        "row_id", "start", "at", "length", "starts", F.posexplode("starts").alias("i", "begin")
    )

    def last_border(begin: Column) -> Column:
        return F.array_max(F.filter(fixed, lambda b: b <= begin))

    begin = F.col("begin")
    in_window = begin < whole
    passed = F.size(F.filter(fixed, lambda b: b <= begin)) - 1
    return cut.select(
        "row_id",
        (F.col("start") + begin - at).alias("start"),
        (F.coalesce(F.get("starts", F.col("i") + 1), end) - begin).alias("length"),
        (F.when(in_window, F.floor(begin / window)).otherwise(whole // window + passed) + first_sequence).alias(
            "sequence_id"
        ),
        F.when(in_window, begin % window).otherwise(begin - last_border(begin)).alias("offset"),
    )


def place_pieces(tokens: DataFrame, window: int = WINDOW, unit: int = UNIT) -> DataFrame:
    """``(row_id, start, length, sequence_id, offset)`` for rows ``(row_id, n_tokens)``."""
    pieces = _pieces(tokens, window, unit)
    counts = pieces.where(F.col("length") >= unit).groupBy("length").count().collect()
    plan = plan_windows({int(r["length"]) // unit: int(r["count"]) for r in counts}, window // unit)
    sequences = max([to - frm + first for _, frm, to, first, _ in plan], default=0)
    rules = tokens.sparkSession.createDataFrame(
        [(a * unit, b, c, d, e * unit) for a, b, c, d, e in plan],
        "length long, from_rank long, to_rank long, first_sequence long, offset long",
    )
    ranked = with_running_total(
        pieces, ["length"], shuffled_bucket("row_id", "start"), ["row_id", "start"], F.lit(1), "rank"
    )
    # The rules are a few hundred rows: at most DEPTH per kind of combination.
    planned = saved(
        ranked.join(
            F.broadcast(rules.withColumnRenamed("length", "__length")),
            (F.col("length") == F.col("__length"))
            & (F.col("rank") >= F.col("from_rank"))
            & (F.col("rank") < F.col("to_rank")),
            "left",
        ).select(
            "row_id",
            "start",
            "length",
            (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"),
            "offset",
        ),
        "pack-pieces",
    )
    left_over = planned.where("sequence_id is null").select("row_id", "start", "length")
    total = left_over.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("n")).first().n
    line = with_running_total(
        left_over, [], shuffled_bucket("row_id", "start"), ["row_id", "start"], F.col("length"), "at"
    )
    return planned.where("sequence_id is not null").unionByName(_cut_at_borders(line, total, window, sequences))


def pack(
    docs: DataFrame, pieces: Sequence[bytes], window: int = WINDOW, unit: int = UNIT, with_ids: bool = True
) -> DataFrame:
    """One row per piece: ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset[, ids])``.

    Every token of every row of ``docs`` lies in exactly one piece; ``ids`` holds the piece's
    token ids as little-endian 32-bit integers and ``ids_crc32`` their checksum. Null and
    empty texts are packed as their closing id. Repeated rows are packed each; an empty table
    gives an empty one.
    """
    tokens = saved(tokenise(docs, pieces).withColumn("row_id", F.monotonically_increasing_id()), "pack-tokens")
    placed = place_pieces(tokens.select("row_id", "n_tokens"), window, unit)
    by_row = placed.groupBy("row_id").agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces")
    )
    kind = np.dtype(id_type(pieces))
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                held = part.column("pieces")
                row = held.value_parent_indices()
                start, length, sequence, offset = held.flatten().flatten()
                texts = [np.frombuffer(ids.as_buffer(), kind) for ids in part.column("ids")]
                packed = [
                    texts[i][at : at + n].astype("<u4").tobytes()
                    for i, at, n in zip(row.to_pylist(), start.to_pylist(), length.to_pylist())
                ]
                columns = [
                    start,
                    length,
                    pa.array(map(zlib.crc32, packed), pa.int64()),
                    part.column("n_tokens").take(row),
                    sequence,
                    offset,
                ]
                if with_ids:
                    columns.append(pa.array(packed, pa.binary()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(row), *columns], ["doc_id", *names])

    schema = [f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"]
    schema += [f"{name} {'binary' if name == 'ids' else 'long'}" for name in names]
    return (
        tokens.join(by_row, "row_id").select("doc_id", "n_tokens", "ids", "pieces").mapInArrow(cut, ", ".join(schema))
    )


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Where every piece of the ``documents`` table lies in the packed sequences."""
    return pack(read_table(spark, tables_dir, "documents"), read_vocabulary(vocabulary_dir), with_ids=False)
