"""Secrets by pattern and by assignment. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from trialworks.llm.secret_scan import find_secrets, pattern_secrets, spans_text, text_secrets

VALUE = "q7Rt2mZx9Lk4"


def literals(text: str) -> list[str]:
    return [text[s.start : s.end] for s in text_secrets(text) if s.kind == "literal"]


@pytest.mark.parametrize(
    "text",
    [
        f'String dbPwd = "{VALUE}";',
        f'{{"credentials": "{VALUE}"}}',
        f"config['db_pwd'] = '{VALUE}'",
        f"export ENCRYPTION_KEY={VALUE}",
        f"private_key: {VALUE}",
        f"<passphrase>{VALUE}</passphrase>",
        f"Authorization: Bearer {VALUE}",
        f"passphrase: str = '{VALUE}'",
        # The value passes through one or more names on its way.
        f"K = '{VALUE}'\nlogin(user='ann', password=K)",
        f"A = '{VALUE}'\nB = A\nclient.secret = settings.B",
        f"SALT='{VALUE}'\nexport DB_PASSWORD=$SALT",
    ],
)
def test_literals_that_reach_a_sensitive_name(text):
    assert literals(text) == [VALUE]


def test_a_value_in_pieces_is_judged_as_a_whole():
    assert literals('a = "q7Rt2m"\npwd = a + "Zx9Lk4"') == ["q7Rt2m", "Zx9Lk4"]


@pytest.mark.parametrize(
    "text",
    [
        "The secret: always smile. Password: required. Token = a small coin",
        f'title = "{VALUE}"',
        'db_pwd = "changeme1234"',
        'password_file = "/etc/keys/db9"',
        'token_url: "https://mail9.example.com/oauth2"',
        "db_pwd = read_password9(user1)",
        "if password == expected2value1: pass",
        f"K = '{VALUE}'\nK = other()\npassword = K",
    ],
)
def test_no_secret(text):
    assert text_secrets(text) == []


def plain_spans(text: str) -> list[tuple]:
    """The patterns read word for word: every match, then those long enough."""
    assign = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_patterns_equal_a_plain_reading():
    draw = random.Random(1)
    parts = ["token", "Secret", "api_key", "ſecret", "toKen", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12", "0123456789ab", "cdef", "é", "\n"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        kinds = ["assign", "access", "hex"]
        assert sorted((s.start, kinds.index(s.kind), s.end) for s in pattern_secrets(text)) == plain_spans(text)
        # All of them are among the results.
        assert set(pattern_secrets(text)) <= set(text_secrets(text))


def test_very_long_texts_take_time_in_proportion():
    # Made up to provoke repeated reading: long names, open quotes, chains of constants.
    for piece in ["a", "a-", 'password="', "a = a + 'b'\n", "token : ", "x.y", "$", "secret>", "\\"]:
        start = time.monotonic()
        text_secrets(piece * (100_000 // len(piece)))
        assert time.monotonic() - start < 20, piece


def test_odd_rows(spark):
    text = f"é pwd='{VALUE}'"
    rows = [(1, text, "x"), (1, text, "x"), (None, text, "x"), (2, None, "x"), (3, "", "x")]
    given = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = find_secrets(given).select("doc_id", spans_text("secrets").alias("spans")).collect()
    span = f"literal:7:{7 + len(VALUE)}"
    assert sorted(map(tuple, found), key=str) == [(1, span), (1, span), (2, ""), (3, ""), (None, span)]
    assert find_secrets(given.limit(0)).collect() == []
