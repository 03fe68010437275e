"""Splits text as byte-level vocabularies expect: words with their leading space, digits, symbols."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import regex

# The published split pattern of byte-level vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A single white space between two other characters always starts a token.
SAFE_CUT = regex.compile(r"(?<=\S)\s(?=\S)")
STRETCH_CHARS = 1 << 20
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def stretches(text: str, length: int = STRETCH_CHARS) -> Iterator[str]:
    """The text in stretches of about ``length`` characters, cut where a token starts."""
    start = 0
    while start < len(text):
        cut = SAFE_CUT.search(text, start + length) if len(text) - start > length else None
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> tuple[bytes, ...]:
    """The pieces of a ``.tiktoken`` file by id; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    return tuple(ranks[i] for i in range(len(ranks)))
