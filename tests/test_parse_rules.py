"""The integer loader rules and word splitting against plain-Python versions
of the same rules, on a few thousand random lines built from the characters
that make export lines hard (commas, spaces, tabs, signs, quotes, dots,
letters, no-break spaces)."""

from __future__ import annotations

import random

import pytest

from playlytics.operators import ingest
from playlytics.operators import text as text_ops

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def java_split(value: str) -> list[str]:
    """Split on commas and drop empty trailing fields; a line with no comma is
    one field."""
    if "," not in value:
        return [value]
    parts = value.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(value: str) -> str:
    start, end = 0, len(value)
    while start < end and value[start] <= " ":
        start += 1
    while end > start and value[end - 1] <= " ":
        end -= 1
    return value[start:end]


def read_int(text: str):
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    n = int(text)
    return n if INT_MIN <= n <= INT_MAX else None


def expected(value: str, trim: bool, blank_rating_is_error: bool):
    """``(ok, user, song, rating)`` for one line under the integer rules."""
    f = java_split(value)
    if len(f) < 2:
        return (False, None, None, None)
    u = read_int(java_trim(f[0]) if trim else f[0])
    s = read_int(java_trim(f[1]) if trim else f[1])
    rating = None
    has_rating = False
    if len(f) == 3:
        raw = f[2]
        txt = java_trim(raw) if trim else raw
        has_rating = len(raw if blank_rating_is_error else txt) > 0
        if has_rating:
            rating = read_int(txt)
    ok = u is not None and s is not None and (not has_rating or rating is not None)
    return (ok, u, s, rating)


def random_lines(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    pieces = ["1", "7", "42", "2147483647", "2147483648", "-3", "+5", "0", " ", "  ", "\t",
              ",", ",", ",", "4.5", "x", '"', " ", "", "-", "+"]
    lines = []
    for _ in range(count):
        lines.append("".join(rng.choice(pieces) for _ in range(rng.randint(0, 7))))
    return lines


@pytest.mark.parametrize(
    "trim,blank_is_error", [(True, False), (True, True), (False, True)],
    ids=["tuple", "table", "strict"],
)
def test_integer_rules_match_python(spark, trim, blank_is_error):
    # Made-up random lines: a seeded mix of digits, signs, separators and junk.
    values = random_lines(3000, seed=11)
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                               "file_name string, line_no int, value string")
    got = {r.line_no: (r.ok, r.user_id, r.song_id, r.rating)
           for r in ingest.checked_plays(df, trim, blank_is_error).collect()}
    for i, v in enumerate(values):
        want = expected(v, trim, blank_is_error)
        have = got[i + 1]
        assert have[0] == want[0], (repr(v), have, want)
        if want[0]:
            assert have[1:] == want[1:], (repr(v), have, want)


def test_short_line_rule_matches_python(spark):
    values = random_lines(3000, seed=12)
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                               "file_name string, line_no int, value string")
    kept = {r.line_no for r in ingest.drop_short_lines(df).collect()}
    assert kept == {i + 1 for i, v in enumerate(values) if len(java_split(v)) >= 3}


def test_tokens_match_python(spark):
    rng = random.Random(13)
    pieces = ["a", "B", " ", "  ", "\t", " ", "é", "é", ",", "word", "\r", "\u2028"]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(2000)]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                               "file_name string, line_no int, value string")
    got = {}
    for r in text_ops.tokenize(df).collect():
        got.setdefault(r.line_no, []).append((r.position, r.word))
    for i, v in enumerate(values):
        if v and set(v) == {" "}:
            want = []
        else:
            want = v.rstrip(" ").split(" ")
        assert [w for _, w in sorted(got.get(i + 1, []))] == want, repr(v)
