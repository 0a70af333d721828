"""How repeated passages are found: long texts, busy triggers, and paths that branch."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from playlytics.llm import byte_dedup, hashing, repeats, word_dedup


def test_parts_of_a_long_text_hold_each_window_once(monkeypatch):
    monkeypatch.setattr(hashing, "SLICE_BYTES", 100)
    text = " ".join(str(i) for i in range(700))
    for units in (repeats.Units(False, 30, 12, True), repeats.Units(True, 13, 5, False)):
        whole = next(units.parts(pa.array([text, ""])))[2]
        grams = hashing.Spans(whole).grams(units.window)
        parts = list(units.parts(pa.array([text])))
        assert len(parts) > 5 and max(len(codes) for _, _, codes, _ in parts) < 150
        found = [(place + i, gram) for _, place, codes, _ in parts for i, gram in enumerate(hashing.Spans(codes).grams(units.window))]
        assert found == list(enumerate(grams))


def test_busy_triggers_give_the_same_result(spark, monkeypatch):
    # Made-up texts: one line in ever new surroundings, some of which come again.
    rng = random.Random(8)
    around = ["".join(rng.choice("abcdefgh ") for _ in range(60)) for _ in range(12)]
    line = "the quick brown fox jumps over the lazy dog and then it sleeps"
    texts = [rng.choice(around) + line + rng.choice(around) + str(i % 5) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)

    def removed():
        return {r.doc_id: r.removed for r in byte_dedup.remove_repeated_bytes(docs).collect()}

    seen, want = set(), {}
    for i, text in enumerate(texts):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 99):
            if text[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(text[at : at + 100])
        want[i] = [tuple(x) for x in np.flatnonzero(np.diff(np.r_[0, gone, 0])).reshape(-1, 2).tolist()]
    assert removed() == want
    monkeypatch.setattr(repeats, "SAMPLED", 1)
    monkeypatch.setattr(repeats, "BUSY", 2)
    assert removed() == want


def test_phrases_of_a_trigger_may_fill_whole_batches(monkeypatch):
    monkeypatch.setattr(byte_dedup, "SORTED", 100)
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(120)).encode() for _ in range(3)]
    owner, doc, phrase = zip(*[(owner, i, text) for owner, text in enumerate(texts) for i in range(7)])
    zero = [0] * len(doc)
    columns = {"doc": doc, "version": zero, "start": zero, "owner": owner}
    phrases = pa.record_batch({k: pa.array(x, pa.int64()) for k, x in columns.items()} | {"phrase": pa.array(phrase, pa.binary())})
    for size in (1, 2, 7, 21):
        batches = [phrases.slice(0, 0), *[phrases.slice(at, size) for at in range(0, 21, size)]]
        found = [tuple(r.values()) for out in byte_dedup._sort_suffixes(100)(iter(batches)) for r in out.to_pylist()]
        assert sorted(found) == sorted([(i, 0, 0, 21) for i in range(1, 7)] * 3)


def test_a_path_ends_where_the_graph_branches(spark):
    # 1-2-3-4 is one path up to the fork at 4; 7-8-9 changes its document at 8; 20-21 is a ring.
    edges = [(1, 2, 0, 5), (2, 3, 0, 6), (3, 4, 0, 7), (4, 5, 0, 8), (4, 6, 1, 3), (7, 8, 1, 8), (8, 9, 2, 9), (20, 21, 3, 0), (21, 20, 3, 1)]
    df = spark.createDataFrame([(*e, 0) for e in edges], "tail long, head long, doc long, start long, version long")
    got = {(r.tail, r["head"]): r.path for r in word_dedup.compacted(df).collect()}
    assert got == {(t, h): {6: 5, 7: 5}.get(s, s) if d == 0 else 0 if d == 3 else s for t, h, d, s in edges}
