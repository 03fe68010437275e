"""Finds which of many names a text contains, in one pass over the text.

The names become one automaton that reads a text once, however many names there are; joining
texts and names on "contains" would compare every text with every name.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialworks.sources.published import stored

# Code points of the names in one automaton; it takes some 50 bytes of a task's memory for each.
NAMES_AT_ONCE = 2_000_000


def _named_rows(
    batches: Iterator[pa.RecordBatch], names: list[str], columns: list[str]
) -> Iterator[pa.RecordBatch]:
    automaton = ahocorasick.Automaton()
    for name in names:
        automaton.add_word(name, name)
    automaton.make_automaton()
    for batch in batches:
        rows, found, places = [], [], []
        texts = [batch.column(c).to_pylist() for c in columns]
        for row, values in enumerate(zip(*texts)):
            named: dict[str, list[str]] = {}
            for column, text in zip(columns, values):
                for name in {name for _, name in automaton.iter(text)} if text else ():
                    named.setdefault(name, []).append(column)
            for name, where in named.items():
                rows.append(row)
                found.append(name)
                places.append(where)
        kept = pa.Table.from_batches([batch]).take(pa.array(rows, pa.int64()))
        kept = kept.append_column("name", pa.array(found, pa.string()))
        yield from kept.append_column("named_in", pa.array(places, pa.list_(pa.string()))).to_batches()


def find_names(df: DataFrame, columns: list[str], names: DataFrame) -> DataFrame:
    """Rows of ``df`` with each name that occurs in one of their text ``columns``.

    ``names`` holds one text column. Names count once, null and empty ones not at all. Added are
    ``name`` and ``named_in``, the columns that hold it, in the order given. A name may lie
    inside a longer word or name; case, accents and blanks must match. Names too many for one
    automaton are looked for in several passes over ``df``, each with a part of them.
    """
    given = names.columns[0]
    distinct = stored(names.select(F.col(given).alias("name")).where("name > ''").distinct(), "names")
    length = distinct.agg(F.sum(F.length("name")).alias("n")).first().n or 0
    passes = max(1, -(-length // NAMES_AT_ONCE))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    found = None
    for number in range(passes):
        part = [r.name for r in distinct.where(F.pmod(F.xxhash64("name"), F.lit(passes)) == number).collect()]
        if not part:
            continue
        rows = df.mapInArrow(
            lambda batches, part=part: _named_rows(batches, part, columns), f"{schema}, name string, named_in array<string>"
        )
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return df.limit(0).withColumns({"name": F.lit(""), "named_in": F.array().cast("array<string>")})
    return found
