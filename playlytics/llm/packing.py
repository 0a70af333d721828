"""Pack tokenized documents into training sequences with little room left.

Bulk-synchronous best-fit. Documents are put in order of length, and so are the
gaps at the ends of open sequences. Sweeps go from the longest to the shortest.
In each, all documents of one length go into the smallest gaps that hold them:
the document with the lowest rank takes the first such gap, the next one the
next, so no gap is asked for twice. The gaps shrink, and the next sweep follows.

Documents and gaps of one length differ only by rank. A sweep therefore matches
ranges of ranks, and its plan has a size bounded by the sequence length, however
many documents there are. Ranks are found by Spark, in blocks.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlytics.llm.tables import documents, written

#: Blocks in which documents of one length are ranked.
RANK_BLOCKS = 512
#: Characters that both tokenizer libraries are known to classify alike.
_COMMON = re.compile("[\t-\r -~ -ɏΑ-ωА-я‐-‧€ぁ-ゖァ-ヺ一-龥]*")
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def encoder(tokenizer_json: str):
    """A function from texts to token ids, for a ``tokenizers`` file.

    Byte-level BPE vocabularies numbered in order of their merges also run in
    ``tiktoken``, which gives the same ids several times faster; texts with
    unusual characters and all other tokenizers use ``tokenizers`` itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    exact, spec = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    vocabulary, merges = model.get("vocab"), model.get("merges", [])
    special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    fast = None
    if (model["type"] == "BPE" and not spec.get("normalizer") and plain.items() <= before.items()
            and [vocabulary.get(x) for x in joined] == list(range(256, 256 + len(joined)))):
        # Bytes are written as characters: visible ones as themselves, the others from U+0100 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        fast = tiktoken.Encoding("texts", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        if fast and _COMMON.fullmatch(text):
            return np.array(fast.encode(text, allowed_special="all"), "<u4")
        return np.array(exact.encode(text, add_special_tokens=False).ids, "<u4")

    return encode


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 1024,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of each text and an end mark, cut where they exceed a sequence.

    Returns ``doc_id, piece, start, length, ids``: ids are little-endian 32-bit
    numbers. All pieces but the first are full. A null text is empty and has
    only its end mark.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(shared.value), np.array([end_id], "<u4")
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows, seen = batch.slice(at, 1000), [], {}
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = seen.get(text)
                    if ids is None:
                        ids = seen[text] = np.concatenate([encode(text or ""), end])
                    first = (len(ids) - 1) % capacity + 1
                    for piece, upto in enumerate(range(first, len(ids) + 1, capacity)):
                        start = upto - capacity if piece else 0
                        rows.append((row, piece, start, upto - start, ids[start:upto].tobytes()))
                of, piece, start, length, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"doc_id {kind}, piece INT, start LONG, length LONG, ids BINARY")


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Where documents go, given how many there are of each length: rows of
    length, first rank, first sequence and offset. A row holds up to the next
    rank listed for its length; ranks and sequences go up together."""
    plan, opened = [], 0
    gaps: list[int] = []
    open_: dict[int, list[tuple[int, int]]] = {}

    def put(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in open_:
                open_[gap] = []
                insort(gaps, gap)
            open_[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                new = -(-left // (capacity // length))
                put(capacity, opened, new)
                opened += new
                continue
            gap = gaps[at]
            first, count = open_[gap].pop()
            if not open_[gap]:
                del open_[gap], gaps[at]
            used = min(count, left)
            plan.append((length, rank, first, capacity - gap))
            put(gap, first + used, count - used)
            put(gap - length, first, used)
            rank, left = rank + used, left - used
    return plan


def pack(pieces: DataFrame, key: list[str], capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to
    ``capacity``; input columns of these names are replaced. ``key`` names
    columns that tell rows apart. Rows equal in them may swap places."""
    block = F.pmod(F.xxhash64(*key), F.lit(RANK_BLOCKS)).cast("int")
    pieces = written(pieces.drop("sequence_id", "offset").withColumn("_block", block), "packing-pieces")
    blocks = pieces.groupBy("length", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = written(blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))), "packing-blocks")
    counts = {row.length: row.n for row in blocks.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = np.array(sorted(sweep(counts, capacity)), np.int64).reshape(-1, 4)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rows, (length, rank) = shared.value, (x.to_numpy(zero_copy_only=False) for x in (length, rank))
        # Lengths and ranks in one number, in the order of the plan.
        at = np.searchsorted(rows[:, 0] << 48 | rows[:, 1], length << 48 | rank, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(rows[at, 2] + rank - rows[at, 1]), pa.array(rows[at, 3])], ["sequence_id", "offset"])

    within = F.row_number().over(Window.partitionBy("length", "_block").orderBy(*key)) - 1
    return (
        pieces.withColumn("_within", within).join(blocks.drop("_n"), ["length", "_block"])
        .withColumn("_place", place(F.col("length"), F.col("_within") + F.col("_before")))
        .select(*[c for c in pieces.columns if c != "_block"], "_place.sequence_id", "_place.offset")
    )


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The byte-level BPE tokenizer in a folder, by default the shared one."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document, with a checksum of its ids and its place
    in a sequence of at most 1,024 tokens."""
    pieces = token_pieces(documents(spark, tables_dir), read_tokenizer(tokenizer_dir), end_id=2)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), ["doc_id", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
