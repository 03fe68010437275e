"""Round trips and counts: chat text, packing, token counts, mixing and fingerprints."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from trialworks.llm.chat import format_conversations, read_back
from trialworks.llm.fingerprints import K, compare_versions, with_anchors
from trialworks.llm.mixing import mix
from trialworks.llm.packing import pack
from trialworks.llm.pretokens import read_vocabulary
from trialworks.llm.token_counts import LongestMatchCounter

DOCUMENTS = "doc_id long, text string, source string, rank int"
VERSIONS = "doc_id long, text string, edited_text string, next_text string"


def test_chat_text_reads_back(spark):
    # Made-up turns, some of them quoting the template.
    parts = ["</turn>", "<turn/>", "### ", "#", "\\", "\n", ": ", "user", "", " ok ", "é", "$1", "<", "assistant: "]
    draw = random.Random(1)
    rows = [
        (conv, turn, draw.choice(["user", "assistant", "a: b", "", None]), "".join(draw.choices(parts, k=5)))
        for conv in range(60)
        for turn in range(draw.randint(1, 6))
    ]
    rows.append((99, 0, "assistant", None))
    back = read_back(format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    found = {r.conv_id: r for r in back.collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [(t.role, t.text) for t in found[conv].turns] == turns
        assert found[conv].loss_text == "".join(text for role, text in turns if role == "assistant")


def test_every_token_is_packed_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(2)
    words = ["the", " cat", "'s", " 12", "\n\n", " été", "  ", "<|endoftext|>", "😀", "!?"]
    texts = ["".join(draw.choices(words, k=draw.choice([1, 30, 700, 5000]))) for _ in range(60)] + [None, ""]
    rows = [(i, t, None, 0) for i, t in enumerate(texts)]
    found = pack(spark.createDataFrame(rows, DOCUMENTS), read_vocabulary()).collect()
    ids, filled = {}, {}
    for piece in sorted(found, key=lambda p: (p.doc_id, p.start)):
        own = ids.setdefault(piece.doc_id, [])
        assert piece.start == len(own)
        own.extend(np.frombuffer(piece.ids, "<u4").tolist())
        filled.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for i, text in enumerate(texts):
        assert ids[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for pieces in filled.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and (ends[-1] == 2048 or ends[-1] & (ends[-1] - 1) == 0)


def test_piece_counts_equal_greedy_splits():
    draw = random.Random(3)
    pieces = {"".join(draw.choices("abc", k=draw.randint(1, 5))).encode() for _ in range(25)} | {b"a", b"b"}
    counter = LongestMatchCounter(pieces)

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            fitting = [p for p in pieces if word.startswith(p)]
            if not fitting:
                return 1
            word, n = word[len(max(fitting, key=len)) :], n + 1
        return n

    for _ in range(3000):
        word = "".join(draw.choices("abc", k=draw.randint(0, 12))).encode()
        assert counter.count(word) == greedy(word), word


def test_sources_meet_their_targets(spark):
    draw = random.Random(4)
    sources = ["a"] * 300 + ["b"] * 60 + ["c"] * 30 + [None] * 20
    rows = [(i, " ".join(["w"] * draw.randint(1, 60)), s, 1) for i, s in enumerate(sources)]
    rows += [(900, None, "a", 1), (901, "", "b", 1), (7, "again", "a", 1), (7, "again", "a", 1)]
    found = mix(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in found)
    total = sum(r.size for r in found)
    by_target = {}
    for r in found:
        by_target.setdefault((r.target, r.source_size), []).append(r.taken)
    assert abs(sum(target for target, _ in by_target) - total) < 1e-6 * total
    for (target, size), taken in by_target.items():
        assert target <= 3 * size and abs(sum(taken) - target) <= max(0.02 * target, 2)
    again = mix(spark.createDataFrame(rows[::-1], DOCUMENTS)).collect()
    assert sorted((r.doc_id, r.size, r.taken) for r in again) == sorted((r.doc_id, r.size, r.taken) for r in found)
    assert mix(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_anchors_are_runs_with_the_smallest_hash_at_an_edge(spark):
    draw = random.Random(8)
    texts = [" ".join(f"w{draw.randrange(30)}" for _ in range(draw.randrange(40))) for _ in range(200)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    words = {w: h for w, h in df.select(F.explode(F.split("text", " ")).alias("w")).select("w", F.hash("w")).collect()}
    for row in with_anchors(df, "text", "anchors").collect():
        hashes = [words[w] for w in row.text.split()]
        runs = [hashes[i : i + K] for i in range(len(hashes) - K + 1)]
        expected = [i for i, run in enumerate(runs) if min(run) in (run[0], run[-1])]
        assert [a.word for a in row.anchors] == (expected or [0]), row.text


def test_fingerprints_follow_shared_text(spark):
    draw = random.Random(6)
    texts = [" ".join(f"w{draw.randrange(5000)}" for _ in range(400)) for _ in range(6)]
    rows = [(i, t, t[: len(t) // 2] + texts[i - 1][: len(t) // 2], texts[i - 1]) for i, t in enumerate(texts)]
    rows += [(10, texts[0], texts[0], texts[0]), (11, None, "", " \n"), (12, "", None, None), (13, "one", "two", None)]
    found = {r.doc_id: r for r in compare_versions(spark.createDataFrame(rows, VERSIONS)).collect()}
    assert found[10].fingerprint == found[0].fingerprint and found[10].near_edited == found[10].near_next == 1
    assert found[11].fingerprint == found[12].fingerprint and found[11].near_next == 1
    assert found[13].near_edited == found[13].near_next == 0
    assert compare_versions(spark.createDataFrame([], VERSIONS)).count() == 0
    # Half of the words are shared with the edited text: a third of both texts' anchors together.
    assert all(0.1 < found[i].near_edited < 0.6 and found[i].near_next < 0.1 for i in range(1, 6))


def test_short_passages_shared_by_long_texts_are_found(spark):
    draw = random.Random(3)
    passage = [f"p{i}" for i in range(100)]
    one, other = ([f"w{draw.randrange(10**9)}" for _ in range(20_000)] for _ in range(2))
    one[5_000:5_100], other[12_000:12_100] = passage, passage
    found = compare_versions(spark.createDataFrame([(1, " ".join(one), " ".join(other), None)], VERSIONS)).first()
    assert found.near_edited > 0
    places = {a.hash: a.word for a in found.anchors}
    shifts = [a.word - places[a.hash] for a in found.edited_anchors if a.hash in places]
    assert shifts.count(7_000) > 40
