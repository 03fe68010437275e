"""Counts word pieces in one pass over each word, without building the pieces.

Greedy longest-match tokenisation cuts off the longest vocabulary piece that starts a word
and goes on with the rest. An automaton does this without looking back: a trie of all pieces
where every node also knows how many pieces are settled when the next byte does not fit
(``popped``), and the node that stands for what is left over then (``failure``).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from trialworks.llm.pretokens import PATTERN, read_vocabulary, stretches
from trialworks.sources.tables import read_table

UNKNOWN = 1  # pieces that a word counts for when the vocabulary cannot spell it


class LongestMatchCounter:
    """``count(word)``: the number of pieces of a greedy longest-match split of a word.

    ``first`` are the pieces that may start a word, ``rest`` those that may follow (the same
    when not given). A word that cannot be spelled counts as one unknown piece.
    """

    def __init__(self, first: Iterable[bytes], rest: Iterable[bytes] | None = None):
        self.child: dict[int, int] = {}  # node * 256 + byte -> node
        self.size = 0
        ends: set[int] = set()
        self.start = self._node()
        self.after = self.start if rest is None else self._node()
        for root, pieces in ((self.start, first), (self.after, rest or [])):
            for piece in filter(None, pieces):
                node = root
                for byte in piece:
                    node = self.child.setdefault(node * 256 + byte, self.size)
                    if node == self.size:
                        self._node()
                ends.add(node)
        self._link(ends)

    def _node(self) -> int:
        self.size += 1
        return self.size - 1

    def _link(self, ends: set[int]) -> None:
        below: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]
        for edge, node in self.child.items():
            below[edge >> 8].append((edge & 255, node))
        self.failure: list[int | None] = [None] * self.size
        self.popped = [0] * self.size
        waiting = deque({self.start, self.after})
        while waiting:
            parent = waiting.popleft()
            for byte, node in below[parent]:
                if node in ends:
                    self.failure[node], self.popped[node] = self.after, 1
                else:
                    left, popped = self.failure[parent], self.popped[parent]
                    while left is not None and left * 256 + byte not in self.child:
                        left, popped = self.failure[left], popped + self.popped[left]
                    if left is not None:
                        self.failure[node], self.popped[node] = self.child[left * 256 + byte], popped
                waiting.append(node)

    def count(self, word: bytes) -> int:
        child, failure, popped = self.child, self.failure, self.popped
        node, pieces = self.start, 0
        for byte in word:
            while (step := child.get(node * 256 + byte)) is None:
                if failure[node] is None:
                    return UNKNOWN
                pieces += popped[node]
                node = failure[node]
            node = step
        while node != self.after and node != self.start:
            if failure[node] is None:
                return UNKNOWN
            pieces += popped[node]
            node = failure[node]
        return pieces


class _Counts(dict):
    """Piece counts of words seen so far; a new word is counted when first asked for."""

    def __init__(self, counter: LongestMatchCounter):
        self.counter = counter

    def __missing__(self, word: str) -> int:
        self[word] = n = self.counter.count(word.encode())
        return n


@lru_cache(maxsize=2)
def _counts(pieces: tuple[bytes, ...]) -> _Counts:
    return _Counts(LongestMatchCounter(pieces))


def count_tokens(docs: DataFrame, pieces: list[bytes], words_kept: int = 500_000) -> DataFrame:
    """``(doc_id, n_words, n_tokens)``: greedy longest-match pieces of every whole text.

    A null or empty text has none; repeated rows are all counted; an empty table gives an
    empty one; more columns of ``docs`` are ignored. ``words_kept`` bounds the words that a
    task remembers. ``pieces`` (the vocabulary) is broadcast.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, split = _counts(vocabulary.value), regex.compile(PATTERN).findall
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                n = total = 0
                for stretch in stretches(text.as_py() or ""):
                    found = split(stretch)
                    n += len(found)
                    total += sum(map(counts.__getitem__, found))
                    if len(counts) > words_kept:
                        counts.clear()
                words.append(n)
                tokens.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")


def document_token_counts(
    spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Token counts of the ``documents`` table; ``vocabulary_dir`` defaults to ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, tables_dir, "documents"), read_vocabulary(vocabulary_dir))
