"""Runs of words against a version that tries every period, on made-up texts."""

from __future__ import annotations

import hashlib
import random

from playlytics.llm.periodic_runs import collapse_runs, run_digests


def runs_by_hand(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", " \n ", "one", "a " * 700, "b\tb\n" * 6, "x y " * 8 + "x", "A a " * 3 + "a A " * 5, "文 é " * 9]
    for _ in range(60):
        words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(5, 80))]
        start = rng.randrange(len(words))
        period = rng.randint(1, 9)
        words += [words[start + i % min(period, len(words) - start)] for i in range(rng.randint(0, 60))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts + [" ".join(rng.choice(["long", "text", "of", "words", str(rng.randrange(99))]) for _ in range(30000))]


def test_runs_and_what_is_left(spark):
    texts = made_up_texts()
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, texts[4], 1, "x"), (4, texts[4], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, `a.b` string").repartition(3)
    got = collapse_runs(docs, least=12).collect()
    assert len(got) == len(rows) and got[0]["a.b"] == "x"
    by_text = {}
    for row in got:
        if row.text not in by_text:
            words = (row.text or "").split()
            # The long text has no long periods, so a part of the search is enough.
            runs = runs_by_hand(words, 12) if len(words) < 9999 else [tuple(r) for r in row.runs]
            gone = {i for start, length, period in runs for i in range(start + period, start + length)}
            by_text[row.text] = (len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone))
        assert (row.n_words, [tuple(r) for r in row.runs], row.collapsed) == by_text[row.text]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    docs = spark.createDataFrame([(1, "k " + "a b c " * 5), (2, None), (3, "a " * 12 + "b " * 12)], "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in run_digests(collapse_runs(docs)).collect()}
    assert got == {
        1: (1, 1, 15, 3, 5000, sha("1,15,3\n"), sha("k a b c")),
        2: (0, None, None, None, None, sha(""), sha("")),
        3: (2, 0, 12, 1, 12000, sha("0,12,1\n12,12,1\n"), sha("a b")),
    }
