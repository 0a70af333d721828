"""Tokenizing and word counts: expected-result SQL on the notes tables, and the
splitting rules on hand-made lines."""

from __future__ import annotations

import pytest

from playlytics.operators import text as ops
from playlytics.plans import text
from tests.compare import assert_same_rows

CASES = [
    (text.tokenize_text, text.TOKENIZE_TEXT_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


@pytest.mark.parametrize(
    "line,tokens",
    [
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        ("   ", []),
        ("  \r", ["", "", "\r"]),
        ("a \u2028", ["a", "\u2028"]),
        ("a\tb", ["a\tb"]),
        ("x y z", ["x y", "z"]),
        ("Word word WORD", ["Word", "word", "WORD"]),
        ("é é", ["é", "é"]),
    ],
)
def test_split_rules(spark, line, tokens):
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no int, value string")
    got = [(r.position, r.word) for r in ops.tokenize(df).orderBy("position").collect()]
    assert got == list(enumerate(tokens))


def test_word_count_keeps_case(spark):
    df = spark.createDataFrame([("tide gull tide harbour Tide gull tide",)], "value string")
    got = {r.word: r.word_count for r in ops.word_count(df).collect()}
    assert got == {"tide": 3, "gull": 2, "harbour": 1, "Tide": 1}


def test_top_words_keeps_ties_at_the_cut(spark):
    lines = ["a a a b b c c d d e"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted((r.word, r.word_count, r.rank) for r in ops.top_words(df, n=2).collect())
    assert got == [("a", 3, 1), ("b", 2, 2), ("c", 2, 2), ("d", 2, 2)]



def test_word_count_job_on_text_files(spark, scratch):
    import os

    # A made-up note file.
    path = os.path.join(scratch, "notes.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("tide gull tide harbour Tide gull tide\n")
    got = {r.word: r.word_count for r in text.word_count_job(spark, path, "text").collect()}
    assert got == {"tide": 3, "gull": 2, "harbour": 1, "Tide": 1}
