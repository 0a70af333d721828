"""Pack tokenized documents without padding and without mixing documents.

Every document is cut into pieces whose lengths are powers of two: as many of the
greatest length as fit, then one for each binary digit of the rest. Each piece
is a sequence of its own, so no sequence crosses documents and none is padded.
Sequences of one length have consecutive numbers, a bucket, from which a
training run draws batches of equal shape.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlytics.llm.tables import documents, written

#: So many different words, with their ids, are remembered in a Python process.
REMEMBERED = 1 << 20


class WordIds(dict):
    """The token ids of words, as little-endian 32-bit numbers."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        found = b"".join(i.to_bytes(4, "little") for i in ids)
        if len(self) < REMEMBERED:
            self[word] = found
        return found

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """Kept between the tasks of a process, which then know most words."""
    return WordIds(tokenizer_json)


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, the greatest first."""
    rest = tokens % longest
    digits = [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]
    return [longest] * (tokens // longest) + digits


def binary_sequences(docs: DataFrame, tokenizer_json: str, end_id: int, longest: int = 2048,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One sequence per piece of every document.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id``: ``start``
    counts the document's ids before the piece, ``ids`` are little-endian 32-bit
    numbers, ``doc_tokens`` is the length of the whole document. Numbers of
    sequences go up from 0, shorter sequences first.

    Each document ends with ``end_id``, so a null, empty or blank text gives one
    sequence of one id. The tokenizer must take words that are separated by ASCII
    blanks one by one and drop the blanks. ``longest`` is a power of two. Rows
    may repeat, and their other columns are not looked at.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the greatest length must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(shared.value), end_id.to_bytes(4, "little")
        task, numbers = TaskContext.get().partitionId(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for row, text in enumerate(part.column("text")):
                    ids, start = words.of_text(text.as_py() or b"") + end, 0
                    for length in binary_lengths(len(ids) // 4, longest):
                        number = numbers[length] = numbers.get(length, -1) + 1
                        rows.append((row, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, number))
                        start += length
                of, *columns = zip(*rows)
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(of)), *map(pa.array, columns, kinds), pa.array([task] * len(of), pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "number", "task"])

    kind = docs.schema[id_column].dataType.simpleString()
    pieces = written(
        docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text")).mapInArrow(
            run, f"doc_id {kind}, start LONG, length LONG, ids BINARY, doc_tokens LONG, number LONG, task LONG"),
        "binary-pieces")
    # Each task has numbered its own pieces by length; what other tasks have before
    # them comes from one row per task and length.
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shorter = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "task").agg(F.max("number").alias("last"))
    buckets = counts.groupBy("length").agg(F.sum(F.col("last") + 1).alias("n")).select(
        "length", F.coalesce(F.sum("n").over(shorter), F.lit(0)).alias("first"))
    firsts = written(counts.join(buckets, "length").select(
        "length", "task", (F.col("first") + F.coalesce(F.sum(F.col("last") + 1).over(before), F.lit(0))).alias("first")), "binary-buckets")
    return pieces.join(firsts, ["length", "task"]).select(
        "doc_id", "start", "length", "ids", "doc_tokens", (F.col("first") + F.col("number")).alias("sequence_id"))


def read_word_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The word BPE tokenizer in a folder, by default the shared one."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def unmixed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in sequences of 1 to 2,048 tokens, with a checksum of
    their ids. A sequence holds one piece, which therefore starts it."""
    return binary_sequences(documents(spark, tables_dir), read_word_tokenizer(tokenizer_dir), end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
