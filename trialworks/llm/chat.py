"""Formats conversations as training text with a loss mask, and reads them back.

A conversation becomes blocks of adjacent turns of one role::

    ### user: first text<turn/>second text</turn>
    ### assistant: answer</turn>

Control strings inside texts and roles are broken up with backslashes, so a text can never
open or close a turn, and reading the output back gives every turn as it was.
Built from DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_START, TURN_BREAK, BLOCK_END = "### ", "<turn/>", "</turn>\n"
ROLE_END = ": "


def escape(text: Column) -> Column:
    """Doubles backslashes and breaks up ``<turn/>``, ``</turn>`` and ``###``."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    text = F.regexp_replace(text, "<(/?turn)", r"<\\$1")
    return F.regexp_replace(text, "##", r"#\\#")


def unescape(text: Column) -> Column:
    """Undoes :func:`escape`: a backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_spans)``, one row per conversation.

    ``turns`` has ``(conv_id, turn, role, text)``; more columns are ignored. Rows are ordered
    by turn, ties by role and text, a null turn first; repeated rows are all kept. A null role
    or text counts as empty. ``loss_spans`` lists ``(start, length)`` in characters of
    ``formatted`` for the text of every turn of ``loss_role``. An empty table gives an empty one.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("__row"),
    )
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("__row")).alias("t"))

    def piece(turn: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get("t", i - 1)["role"] != turn["role"])
        closes = (i == F.size("t") - 1) | (F.get("t", i + 1)["role"] != turn["role"])
        # A colon in a role would end it early; the role's own colons are escaped.
        role = F.regexp_replace(escape(turn["role"]), ":", r"\\:")
        return F.struct(
            F.when(opens, F.concat(F.lit(BLOCK_START), role, F.lit(ROLE_END))).otherwise("").alias("head"),
            escape(turn["text"]).alias("body"),
            F.when(closes, F.lit(BLOCK_END)).otherwise(F.lit(TURN_BREAK)).alias("tail"),
            (turn["role"] == loss_role).alias("loss"),
        )

    pieces = sorted_turns.select("conv_id", F.transform("t", piece).alias("p"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def add(state: Column, p: Column) -> Column:
        begins = state["at"] + F.length(p["head"])
        length = F.length(p["body"])
        span = F.struct(begins.alias("start"), length.alias("length"))
        return F.struct(
            (begins + length + F.length(p["tail"])).alias("at"),
            F.when(p["loss"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return pieces.select(
        "conv_id",
        F.array_join(F.transform("p", lambda p: F.concat(p["head"], p["body"], p["tail"])), "").alias("formatted"),
        F.aggregate("p", start, add, lambda state: state["spans"]).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """``(conv_id, turns, loss_text)`` read from formatted text and its loss spans alone."""
    blocks = F.filter(F.split("formatted", BLOCK_END), lambda b: b != "")
    role = r"(?s)^### ((?:[^\\:]|\\.)*): "
    turns = F.flatten(
        F.transform(
            blocks,
            lambda b: F.transform(
                F.split(F.regexp_replace(b, role, ""), TURN_BREAK),
                lambda text: F.struct(
                    unescape(F.regexp_extract(b, role, 1)).alias("role"), unescape(text).alias("text")
                ),
            ),
        )
    )
    loss = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"])))
    return formatted.select("conv_id", turns.alias("turns"), F.array_join(loss, "").alias("loss_text"), "formatted")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads the output back and returns digests of what it holds."""
    back = read_back(format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
