"""Token counts by parts against the tokenizer on whole texts."""

from __future__ import annotations

import os
import random

import sentencepiece

from playlytics.llm import token_counts
from playlytics.llm.tables import documents


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_known_counts_and_made_up_texts(spark):
    rng = random.Random(4)
    texts = ["", "the", "international", "a  b", "</s>", " ", "  ", "a ", " a", "\u2581", "a\u2581\u2581b \u2581", "\t \n x", "<0x41>", "ﬁ Ⅳ e\u0301", "\x00 a", None]
    texts += ["".join(rng.choice([" ", " ", "\u2581", "\t", "a", "th", "e", "ing", "文", "é", "🎵", "\u00a0"]) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    texts += ["x" * 50_000, " " * 50_000, "word " * 50_000]
    encode = sentencepiece.SentencePieceProcessor(model_file=model_file()).encode
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, tokens string").repartition(3)
    got = {r.doc_id: r.tokens for r in token_counts.count_merged_tokens(docs, model_file()).collect()}
    assert got == {i: None if t is None else len(encode(t)) for i, t in enumerate(texts)}
    assert [got[i] for i in range(5)] == [0, 1, 1, 3, 3]
    assert token_counts.count_merged_tokens(docs.limit(0), model_file()).count() == 0


def test_all_documents(spark, odd_dir):
    encode = sentencepiece.SentencePieceProcessor(model_file=model_file()).encode
    want = [(r.doc_id, None if r.text is None else len(encode(r.text))) for r in documents(spark, odd_dir).select("doc_id", "text").collect()]
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(token_counts.merged_token_counts(spark, odd_dir).collect()) == order(want)
