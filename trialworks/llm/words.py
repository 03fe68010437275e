"""Reading words of Arrow text columns, with one computation per distinct word.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``), A-Z in
lower case. Corpora repeat their words, so tasks number the words they meet and compute
hashes, scores or vectors once per distinct word; documents are then arrays of numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

GROUP_BYTES = 4 << 20


def text_groups(texts: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``group_bytes`` together (one row at least)."""
    sizes = np.array([x or 0 for x in pa.compute.binary_length(texts).to_pylist()], dtype=np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > group_bytes:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


class WordTable:
    """Numbers distinct words and keeps a row of ``features`` for each.

    ``features`` turns a list of words (bytes) into an array with a row per word. The table
    starts anew once it holds ``limit`` words, which bounds a task's memory.
    """

    def __init__(self, features: Callable[[list[bytes]], np.ndarray], limit: int = 400_000):
        self.features, self.limit = features, limit
        self._clear()

    def _clear(self) -> None:
        self.index: defaultdict[bytes, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.values = self.features([])

    def read(self, texts: list[bytes | None], split: Callable[[bytes], list] = lambda t: t.lower().split()):
        """``(ids, starts)``: word numbers of all texts in a row, and where each text begins.

        ``values[ids]`` holds the words' features until the next call.
        """
        if len(self.index) > self.limit:
            self._clear()
        parts, starts = [], np.zeros(len(texts) + 1, dtype=np.int64)
        number = self.index.__getitem__
        for i, text in enumerate(texts):
            words = split(text) if text else []
            parts.append(np.fromiter(map(number, words), dtype=np.int32, count=len(words)))
            starts[i + 1] = starts[i] + len(words)
        new = list(islice(self.index, len(self.values), None))
        if new:
            self.values = np.concatenate([self.values, self.features(new)])
        return (np.concatenate(parts) if parts else np.zeros(0, np.int32)), starts
