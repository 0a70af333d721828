"""Remove passages of bytes that occurred earlier in the corpus.

Prefix-free parsing with overlaps. Texts are parsed into phrases at triggers, bytes
whose rolling hash is the least around. Phrases overlap by the length of a match, so
every match lies inside one phrase. In highly repetitive text the same phrases come
again and again; the dictionary holds each once, with its first place in the parse.

Only phrases that share their trigger can have matches in common. Their suffixes are
sorted together, as far as a match is long: equal ones become neighbours, and the
places of their phrases in the parse tell which comes first in the corpus. Triggers
with very many phrases are settled window by window instead, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlytics.llm import hashing
from playlytics.llm.repeats import Units, document_key, repeated_spans
from playlytics.llm.suffixes import sorted_suffixes
from playlytics.llm.tables import documents

#: About so many bytes of phrases are sorted at a time, and all phrases of a trigger.
SORTED = 1 << 20

_WINDOWS = "doc LONG, version LONG, start LONG, windows LONG"


def remove_repeated_bytes(docs: DataFrame, length: int = 100, trigger: int = 48,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add what is left of each text, and the spans that were removed.

    A byte goes if any ``length`` bytes around it also start earlier: in a
    document with a smaller id, or further left in the same one. Matches are
    judged on the texts as given and never cross documents.

    Adds ``kept`` (binary, since a cut can fall inside a character) and
    ``removed`` (array of ``start, end`` byte positions); input columns of these
    names are replaced. A null text is empty. Documents with a null id come
    last, and of two texts with the same id the one with the smaller hash comes
    first. Rows equal in id and text are one document: each gets its result.
    """
    if not 8 <= trigger <= length:
        raise ValueError("the trigger must have 8 bytes or more and fit into a match")
    docs = docs.drop("kept", "removed")
    spans = repeated_spans(docs, Units(False, length, trigger, within=True), id_column, text_column,
                           lambda phrases: _repeated_suffixes(phrases, length))
    doc, version = document_key(id_column, text_column)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), doc, version,
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("bytes"))
    joined = whole.join(spans, ["doc", "version"], "left")
    return joined.select("row.*", kept_bytes(F.col("bytes"), F.col("spans")).alias("kept"),
                         F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("removed"))


def _repeated_suffixes(phrases: DataFrame, length: int) -> DataFrame:
    """Windows of different phrases that start earlier in another one."""
    sorted_ = (
        phrases.where("not busy").repartition("owner").sortWithinPartitions("owner").mapInArrow(_sort_suffixes(length), _WINDOWS)
    )
    same = Window.partitionBy("half", "whole").orderBy("doc", "version", "start")
    spread = (
        phrases.where("busy").mapInArrow(_hashed_suffixes(length), "doc LONG, version LONG, start LONG, half LONG, whole LONG")
        .withColumn("rank", F.rank().over(same)).where("rank > 1")
        .select("doc", "version", "start", F.lit(1).cast("long").alias("windows"))
    )
    return sorted_.unionByName(spread)


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all phrases, and where each begins and ends in them."""
    phrases = batch.column("phrase")
    lengths = np.fromiter((len(x.as_buffer()) for x in phrases), np.int64, len(phrases))
    data = np.frombuffer(b"".join(x.as_buffer() for x in phrases), np.uint8)
    return data, np.r_[0, np.cumsum(lengths)]


def _sort_suffixes(length: int):
    """Phrases in order of their trigger to the windows that are repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            owner = batch.column("owner").to_numpy(zero_copy_only=False)
            if size > SORTED and len(owner):
                # Up to here all phrases of a trigger are complete.
                cut = int(np.searchsorted(owner, held[-1].column("owner")[-1].as_py(), "right"))
                held.append(batch.slice(0, cut))
                batch = batch.slice(cut)
                if batch.num_rows:
                    yield repeats(held)
                    held, size = [], 0
            if batch.num_rows:  # all of it may belong to the last trigger
                held.append(batch)
                size += batch.column("phrase").nbytes
        if held:
            yield repeats(held)

    def repeats(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.Table.from_batches(batches)
        data, bounds = _joined(batch)
        doc, version, start, owner = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("doc", "version", "start", "owner"))
        of = np.repeat(np.arange(len(owner)), np.diff(bounds))
        group = np.cumsum(np.r_[False, owner[1:] != owner[:-1]])
        _, levels = sorted_suffixes(group[of] * 256 + data, bounds[1:][of], length)
        width = 1 << (length.bit_length() - 1)
        at, of = hashing.positions(bounds[:-1], np.diff(bounds) - length + 1)
        if len(levels) < length.bit_length():
            at, of = at[:0], of[:0]  # all suffixes differ before a match is complete
        else:
            # Equal ranks at both ends of a window: all of it is equal.
            front, back = levels[-1][at], levels[-1][at + length - width]
            place = [start[of] + at - bounds[of], version[of], doc[of]]
            order = np.lexsort([*place, back, front])
            differ = np.r_[True, (np.diff(front[order]) != 0) | (np.diff(back[order]) != 0)][: len(at)]
            first = np.flatnonzero(differ)[np.cumsum(differ) - 1]
            # A copy of the same row is in the same place and doesn't count as earlier.
            later = np.any([x[order] != x[order][first] for x in place], axis=0)
            at, of = at[order][later], of[order][later]
            order = np.argsort(at, kind="stable")
            at, of = at[order], of[order]
        opens = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (of[1:] != of[:-1])][: len(at)])
        windows = np.diff(np.r_[opens, len(at)])
        at, of = at[opens], of[opens]
        columns = doc[of], version[of], start[of] + at - bounds[of], windows
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["doc", "version", "start", "windows"])

    return run


def _hashed_suffixes(length: int):
    """Phrases to their single windows, by two hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                data, bounds = _joined(batch)
                spans = hashing.Spans(hashing.byte_codes(data))
                at, of = hashing.positions(bounds[:-1], np.diff(bounds) - length + 1)
                doc, version, start = (batch.column(x).to_numpy(zero_copy_only=False)[of] for x in ("doc", "version", "start"))
                half, all_ = (spans.hash(at, at + n).view(np.int64) for n in (length // 2, length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (doc, version, start + at - bounds[of], half, all_)], names=["doc", "version", "start", "half", "whole"])

    return run


def kept_bytes(data, spans) -> F.Column:
    """The bytes outside the spans, joined."""
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(data).cast("long")))
    gaps = F.zip_with(begins, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    return F.when(spans.isNull(), data).otherwise(F.array_join(gaps, "").cast("binary"))


def kept_text(text, spans) -> F.Column:
    """The characters outside the spans, joined. One that a span cuts in two goes."""
    data = text.cast("binary")

    def whole(piece):
        # A character's later bytes begin with the digits 8 to B, first bytes with C to F.
        first, last = (F.hex(F.substring(piece, at, F.lit(3))) for at in (F.lit(1), F.greatest(F.length(piece) - 2, F.lit(1))))
        head = F.length(F.regexp_extract(first, "^(?:[89AB].)*", 0)) / 2
        tail = F.length(F.regexp_extract(last, "^(?:..)*?([CD].|E.(?:[89AB].)?|F.(?:[89AB].){0,2})$", 1)) / 2
        return F.substring(piece, (head + 1).cast("int"), (F.length(piece) - head - tail).cast("int")).cast("string")

    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(data).cast("long")))
    pieces = F.zip_with(begins, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")))
    return F.array_join(F.transform(pieces, whole), "")


def byte_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes repeat earlier text and what remains."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_bytes(documents(spark, tables_dir)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
