"""Sequences of binary lengths, put together again and compared with the tokenizer."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlytics.llm import binary_packing
from playlytics.llm.tables import documents


def test_lengths():
    assert binary_packing.binary_lengths(2 * 64 + 37, 64) == [64, 64, 32, 4, 1]
    assert binary_packing.binary_lengths(64, 64) == [64]
    assert binary_packing.binary_lengths(1, 64) == [1]


def test_every_text_comes_back(spark, tiny_dir):
    # Made-up texts with odd blanks, accents apart from their letters, and marks of the tokenizer.
    odd = [None, "", " \n", "it's  It'S\tÉé ΣΑΣ", "a b c\x1cd\x85e", "<|endoftext|> x<|endoftext|>y", "文字 12345 !!?", "w " * 5000]
    docs = documents(spark, tiny_dir).select("doc_id", "text", F.lit(1).alias("ids")).unionByName(
        spark.createDataFrame([(-i - 1, t, 1) for i, t in enumerate(odd)], "doc_id long, text string, ids int"))
    spec = binary_packing.read_word_tokenizer()
    encode = Tokenizer.from_str(spec).encode
    got = binary_packing.binary_sequences(docs, spec, end_id=1, longest=256).collect()
    texts = defaultdict(list)
    for row in got:
        assert len(row.ids) == 4 * row.length and row.length & (row.length - 1) == 0 and row.length <= 256
        texts[row.doc_id].append((row.start, bytes(row.ids), row.doc_tokens))
    for row in docs.collect():
        ids = encode(row.text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(texts.pop(row.doc_id))
        assert b"".join(p[1] for p in pieces) == np.array(ids, "<u4").tobytes()
        assert {p[2] for p in pieces} == {len(ids)}
    assert not texts
    numbers = sorted((row.sequence_id, row.length) for row in got)
    assert [n for n, _ in numbers] == list(range(len(got)))
    assert [length for _, length in numbers] == sorted(length for _, length in numbers)


def test_no_documents_and_wrong_length(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert binary_packing.binary_sequences(docs, binary_packing.read_word_tokenizer(), 1).count() == 0
    with pytest.raises(ValueError):
        binary_packing.binary_sequences(docs, "", 1, longest=100)
