"""Finds credentials in texts by reading the assignments in them.

Two readings of a text are combined:

* fixed patterns: a sensitive word next to a value, cloud access keys, long hexadecimal runs;
* a lexer for what source and configuration files have in common: a name, an assignment sign,
  and a value made of quoted literals, bare words and other names. Names keep the values given
  to them, so a literal counts for every name it reaches: in ``K = "..."; login(password=K)``
  the literal is a password. A literal is reported when it ends up under a sensitive name and
  looks like a credential rather than a word, a placeholder or a path.

Spans count code points, with an exclusive end. Each document is read on its own, as a whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.sources.tables import read_table

# Kinds in the order in which spans that start together are listed.
PATTERN_KINDS = ["assign", "access", "hex"]
LITERAL = "literal"
SECRETS = "array<struct<kind: string, start: long, end: long, name: string, score: double>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ASSIGN_VALUE = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# A name at the start of a word, closing marks of a key or index, perhaps a type, then the sign.
_TARGET = re.compile(
    r"""(?<![\w$])(?<![\w$][.-])([A-Za-z_][\w$]*+(?:[.-][A-Za-z_][\w$]*+)*+)["'\])]{0,3}+
        (?:\x20?:\x20?[A-Za-z_][\w.]{0,40}+(?:\[[\w.,\x20]{0,40}\])?(?=\x20?=[^=]))?
        (?:[\x20\t]{0,40}+(?::=|=>|=(?![=~])|:(?![:/]))[\x20\t]{0,40}+|>(?=[^<>\s]{1,200}</))
        (?:(?:Bearer|Basic)\x20)?""",
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""[bfru]{0,2}"((?:[^"\\\n]++|\\.)*+)"
      | [bfru]{0,2}'((?:[^'\\\n]++|\\.)*+)'
      | `([^`\n]*+)`
      | \$\{?([A-Za-z_]\w*+)\}?
      | ([^\s"'`,;(){}\[\]<>:=]++={0,2}+)(?!\()""",
    re.VERBOSE | re.ASCII,
)
_JOIN = re.compile(r"[\x20\t]{0,40}+\+[\x20\t]{0,40}+(?:\\?\n[\x20\t]{0,80}+)?|[\x20\t]{1,40}+(?=[\"'])")

# How strongly a name's words speak for a credential, alone or in pairs.
_SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "passwort": 1.0, "pass": 0.8,
    "secret": 1.0, "secrets": 0.8, "token": 1.0, "apikey": 1.0, "credential": 1.0, "credentials": 1.0,
    "authorization": 0.9, "auth": 0.8, "bearer": 0.9, "api key": 1.0, "access key": 1.0, "secret key": 1.0,
    "private key": 1.0, "encryption key": 1.0, "signing key": 1.0, "master key": 1.0, "account key": 1.0,
}
# A name that ends in one of these describes a credential instead of holding it.
_DESCRIBING = {
    "name", "file", "path", "url", "uri", "type", "field", "label", "hint", "length", "count", "id", "policy",
    "expiry", "format", "prefix", "column", "header", "message", "limit", "version", "date", "hash", "endpoint",
}
_PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|dummy|your[_-]|xxxx|\*\*\*|\.\.\.|\$\{|\{\{|%s|^<.*>$|://")

LEAST_LENGTH = 8
LONGEST_VALUE = 4096  # a private key in text form fits
STRONG_BITS = 36.0
REPORTED_FROM = 0.6


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0


class Piece(NamedTuple):
    """A literal in the text that is part of a value."""

    start: int
    end: int


@lru_cache(maxsize=50_000)
def sensitivity(name: str) -> float:
    """0 to 1: how likely a value under this name is a credential."""
    words = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    words = [w.lower() for w in words]
    if not words or words[-1] in _DESCRIBING:
        return 0.0
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return max((_SENSITIVE.get(w, 0.0) for w in [*words, *pairs]), default=0.0)


def strength(value: str) -> float:
    """0 to 1: how much a value looks like a credential; words and placeholders score low."""
    if len(value) < LEAST_LENGTH or any(c.isspace() for c in value) or _PLACEHOLDER.search(value):
        return 0.0
    counts = Counter(value)
    bits = -sum(n * math.log2(n / len(value)) for n in counts.values())
    letters = any(c.isalpha() for c in value)
    others = any(not c.isalpha() and c not in "._-/" for c in value)
    return min(1.0, bits / STRONG_BITS) * (1.0 if letters and others else 0.5)


def pattern_secrets(text: str) -> list[Secret]:
    """What the fixed patterns find, leftmost and not overlapping within a kind."""
    found = [
        Secret("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[2]) >= _ASSIGN_VALUE
    ]
    found += [Secret("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [Secret("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _value_pieces(text: str, at: int, constants: dict[str, list[Piece]]) -> list[Piece]:
    """The literals that make up the value at ``at``, with known names replaced by theirs."""
    pieces: list[Piece] = []
    while term := _TERM.match(text, at):
        group = term.lastindex
        known = constants.get(term[group].rsplit(".", 1)[-1]) if group >= 4 else None
        if known is not None:
            pieces += known
        elif group != 4:
            pieces.append(Piece(*term.span(group)))
        joint = _JOIN.match(text, term.end())
        if not joint:
            break
        at = joint.end()
    return pieces


def literal_secrets(text: str) -> list[Secret]:
    """Literals that reach a sensitive name through assignments, best score first kept."""
    constants: dict[str, list[Piece]] = {}
    found: dict[Piece, Secret] = {}
    at = 0
    while target := _TARGET.search(text, at):
        at = target.end()
        pieces = _value_pieces(text, at, constants)
        name = target[1]
        if not pieces or sum(p.end - p.start for p in pieces) > LONGEST_VALUE:
            constants.pop(name.rsplit(".", 1)[-1], None)
            continue
        constants[name.rsplit(".", 1)[-1]] = [p for p in pieces if p.end > p.start]
        weight = sensitivity(name)
        if weight < REPORTED_FROM:
            continue
        score = weight * strength("".join(text[p.start : p.end] for p in pieces))
        if score >= REPORTED_FROM:
            for piece in pieces:
                if piece.end > piece.start and (piece not in found or found[piece].score < score):
                    found[piece] = Secret(LITERAL, piece.start, piece.end, name, round(score, 6))
    return list(found.values())


def text_secrets(text: str) -> list[Secret]:
    """All secrets of a text by start, then kind. Literals inside a pattern's span add nothing."""
    found = pattern_secrets(text)
    reach, covered = 0, []
    for start, end in sorted((s.start, s.end) for s in found):
        reach = max(reach, end)
        covered.append((start, reach))
    literals = sorted(literal_secrets(text), key=lambda s: s.start)
    place = 0
    for literal in literals:
        while place < len(covered) and covered[place][0] <= literal.start:
            place += 1
        if place == 0 or covered[place - 1][1] < literal.end:
            found.append(literal)
    order = {kind: n for n, kind in enumerate([*PATTERN_KINDS, LITERAL])}
    return sorted(found, key=lambda s: (s.start, order[s.kind], s.end))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    struct = pa.struct(
        {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "name": pa.string(), "score": pa.float64()}
    )
    for batch in batches:
        secrets = [[s._asdict() for s in text_secrets(t.as_py() or "")] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(secrets, pa.list_(struct))], ["doc_id", "secrets"]
        )


def find_secrets(documents: DataFrame) -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``documents``: kind, span, name and score of each.

    Null and empty texts have none; repeated rows and rows without an id are read like others;
    other columns are ignored. An empty table gives an empty one.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scan, f"doc_id long, secrets {SECRETS}"
    )


def spans_text(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of the ``documents`` table: counts per pattern, their digest, and all spans."""
    secrets = find_secrets(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != LITERAL)
    return secrets.select(
        "doc_id",
        *[count(kind) for kind in PATTERN_KINDS],
        F.sha2(spans_text(by_pattern), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )
