"""The corpus pipeline from end to end on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from playlytics.llm.tables import documents


def test_every_stage_keeps_the_columns_and_the_last_packs(spark, tiny_dir):
    docs = documents(spark, tiny_dir)
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tiny_dir)
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.run(spark, tiny_dir)
    assert packed.where("offset + length > 1024").isEmpty() and packed.count() > 0


def test_a_repeated_document_stays_once(spark):
    # Made-up rows: one stored twice, equal texts without an id, and empty texts.
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "g h i j k l"), (None, "g h i j k l"), (2, ""), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "g h i j k l"), (1, "a b c d e f"), (2, ""), (3, "")]


def test_stages_with_odd_rows(spark, tiny_dir):
    # Made-up rows: null and empty texts, a null id and source, a long text, and columns named like results of operators.
    passage = "the same long passage of words that stands in two of these documents and goes from the second one, all of it \ufffd"
    rows = [(1, None, "a"), (2, "", None), (None, "some words here", "a"), (3, "first " + passage, "b"), (4, "other \ufffd " + passage + " end", "b"),
            (5, " ".join(str(i) for i in range(50000)), "a"), (6, " \n", "b")]
    schema = "doc_id long, text string, source string, score string, kept int, removed int, size int, `group` int, copies int, chance int, others int, n_chars long"
    docs = spark.createDataFrame([(*r, "s", 1, 2, 3, 4, 5, 6, 7, len(r[1] or "")) for r in rows], schema)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tiny_dir).count() == 0, name
        got = stage(spark, docs, tiny_dir)
        if stage is corpus_pipeline.pack_sequences:
            assert {r.doc_id for r in got.select("doc_id").collect()} == {r[0] for r in rows}
            continue
        assert got.schema.simpleString() == docs.schema.simpleString()
        found = got.collect()
        assert all(tuple(r)[3:11] == ("s", 1, 2, 3, 4, 5, 6, 7) and r.n_chars == len(r.text or "") for r in found), name
        if stage is corpus_pipeline.drop_near_copies:
            assert {r.doc_id for r in found} == {r[0] for r in rows} - {4}
        if stage is corpus_pipeline.cut_repeats:
            assert {r.doc_id: r.text for r in found} == {r[0]: r[1] for r in rows} | {4: "other \ufffd end"}
