"""Find every fixed-length window of bytes or words that occurred before.

A corpus has about as many windows as it has bytes or words, too many to
compare one by one. They are compared in phrases instead:

1. Every window is owned by the least of the gram hashes inside it, its trigger.
   This choice depends only on the window's own content, so equal windows have equal
   owners. Consecutive windows with the same owner form one phrase, which overlaps
   its neighbours, and a text becomes a short list of phrases.
2. Equal phrases are matched as wholes. All but the first are repeats.
3. Only where one owner has several different phrases can they still share some
   windows. The first of each of these phrases, with its place, is handed on to the
   caller, who compares them in a way that suits bytes or words.

Each phrase is compared by two independent 64-bit hashes, of its owner and of its
whole content. Owners with very many phrases, such as a few words that stand in
ever new surroundings, are marked, and their phrases are dealt over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.llm import hashing
from playlytics.llm.tables import written

_RUNS = "doc LONG, version LONG, start LONG, windows LONG, owner LONG, content LONG, repeated BOOLEAN"

#: What is handed on: a phrase's place, its owner, whether that has very many
#: phrases, and its bytes, or a 64-bit code for each of its words.
PHRASES = "doc LONG, version LONG, start LONG, owner LONG, busy BOOLEAN, phrase BINARY"

#: The place of documents without an id in the order of documents: last.
NO_ID = 2**63 - 1

#: About so many phrases are looked through for copies at a time, and so many are sent
#: on together.
HELD = 1 << 19
SENT = 1 << 15

#: One document in so many tells which owners are busy, and how many phrases these have
#: there at least. No more than so many owners are marked.
SAMPLED = 64
BUSY = 256
MOST_BUSY = 4096


@dataclass(frozen=True)
class Units:
    """What a window is made of: ``window`` bytes or words, found through grams
    of ``gram`` of them. ``within`` tells whether an earlier place in the same
    document counts as an earlier one."""

    by_word: bool
    window: int
    gram: int
    within: bool

    def parts(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Texts, or overlapping parts of a long one: the row number of the first,
        the place of its first unit in its text, codes of all units, and where each
        text begins and ends in them. Every window lies in one part."""
        for row, data, bounds in hashing.slices(column):
            units, code = data, hashing.byte_codes
            if self.by_word:
                units, bounds = hashing.word_codes(data, bounds)
                code = np.asarray
            if len(bounds) > 2 or len(units) <= 2 * hashing.SLICE_BYTES:
                yield row, 0, code(units), bounds
                continue
            for low in range(0, len(units) - self.window + 1, hashing.SLICE_BYTES):
                part = units[low : low + hashing.SLICE_BYTES + self.window - 1]
                yield row, low, code(part), np.array([0, len(part)])

    @property
    def order(self) -> list[str]:
        return ["doc", "version", "start"] if self.within else ["doc"]


def document_key(id_column: str, text_column: str) -> list[F.Column]:
    """``doc`` and ``version``, which name a document: its id (a null one comes
    after all others) and a hash of its text. Rows equal in both are copies of
    one row and count as one document."""
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("version"),
    ]


def repeated_spans(docs: DataFrame, units: Units, id_column: str, text_column: str,
                   compared: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per document, what its repeated windows cover.

    ``compared`` takes the phrases that may share windows and returns the windows
    that occurred before, as ``doc, version, start, windows``.

    Returns ``doc, version, spans``: spans are ``(start, end)`` in order, and
    neither touch nor overlap. Documents without a repeat have no row.
    """
    texts = docs.select(*document_key(id_column, text_column), F.col(text_column).alias("text"))
    busy = written(_busy_owners(texts, units), "busy-owners")
    # At most MOST_BUSY rows.
    found = texts.mapInArrow(_runs_of(units), _RUNS).join(F.broadcast(busy), "owner", "left").withColumn("busy", F.col("busy").isNotNull())
    group = F.when(F.col("busy"), F.xxhash64("owner", "content")).otherwise(F.col("owner"))
    found = found.withColumn("group", group).repartition("group")
    same_run = Window.partitionBy("group", "content").orderBy(*units.order)
    same_group = Window.partitionBy("group")
    marked = written(
        found.withColumn("repeated", F.col("repeated") | (F.rank().over(same_run) > 1))
        .withColumn("unsure", F.col("busy") | (F.min("content").over(same_group) != F.max("content").over(same_group)))
        .where("repeated or unsure")
        .select("doc", "version", "start", "windows", "owner", "busy", "repeated"),
        "repeated-phrases",
    )
    unsure = marked.where("not repeated").groupBy("doc", "version").agg(
        F.collect_list(F.struct("start", "windows", "owner", "busy")).alias("runs"))
    phrases = written(texts.join(unsure, ["doc", "version"]).mapInArrow(_phrases_of(units), PHRASES), "phrases")
    place = ["doc", "version", "start", "windows"]
    covered = marked.where("repeated").select(place).unionByName(written(compared(phrases).select(place), "repeated-windows"))
    return _merged(covered.withColumn("end", F.expr(f"start + windows + {units.window - 1}")))


def _busy_owners(texts: DataFrame, units: Units) -> DataFrame:
    """Owners with so many phrases that one task should not get them all. Which ones
    are found makes no difference to the result."""
    sample = texts.where(F.pmod("version", F.lit(SAMPLED)) == 0).mapInArrow(_runs_of(units), _RUNS)
    return (
        sample.where("not repeated").groupBy("owner")
        .agg(F.count("*").alias("runs"), (F.min("content") != F.max("content")).alias("busy"))
        .where(F.col("busy") & (F.col("runs") >= BUSY)).orderBy(F.desc("runs"), "owner").limit(MOST_BUSY).select("owner", "busy")
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Join spans of a document that touch or overlap."""
    document = Window.partitionBy("doc", "version").orderBy("start", "end")
    reach = F.max("end").over(document.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(document.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "version", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc", "version")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _runs_of(units: Units):
    """Texts to phrases: runs of windows with one owner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, held = [], 0
            for row, place, codes, bounds in units.parts(batch.column("text")):
                spans = hashing.Spans(codes)
                grams = spans.grams(units.gram)
                owners = hashing.least_in_window(grams, units.window - units.gram + 1)
                at, of = hashing.positions(bounds[:-1], np.diff(bounds) - units.window + 1)
                if not len(at):
                    continue
                owner = owners[at]
                first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (of[1:] != of[:-1])])
                start, windows, of = at[first], np.diff(np.r_[first, len(at)]), of[first]
                content = spans.hash(start, start + windows - 1 + units.window)
                parts.append((of + row, place + start - bounds[of], windows, grams[owner[first]], content))
                held += len(start)
                if held > HELD:
                    yield from _located(batch, units, *map(np.concatenate, zip(*parts)))
                    parts, held = [], 0
            if parts:
                yield from _located(batch, units, *map(np.concatenate, zip(*parts)))

    return run


def _phrases_of(units: Units):
    """Texts with a list of their phrases to one row a phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            upto = np.r_[0, np.cumsum(runs.value_lengths().to_numpy(zero_copy_only=False))]
            runs = runs.flatten()
            starts, counts = (runs.field(x).to_numpy(zero_copy_only=False) for x in ("start", "windows"))
            for row, data, bounds in hashing.slices(batch.column("text")):
                values = data
                if units.by_word:
                    values, bounds = hashing.word_codes(data, bounds)
                n = len(bounds) - 1
                mine = slice(upto[row], upto[row + n])
                of = np.repeat(np.arange(n), np.diff(upto[row : row + n + 1]))
                begin = starts[mine] + bounds[of]
                end = begin + counts[mine] + units.window - 1
                phrases = pa.array([values[a:b].tobytes() for a, b in zip(begin, end)], pa.binary())
                place = [batch.column(x).take(pa.array(of + row)) for x in ("doc", "version")]
                owner, busy = (runs.field(x)[mine.start : mine.stop] for x in ("owner", "busy"))
                yield pa.RecordBatch.from_arrays(
                    [*place, pa.array(starts[mine]), owner, busy, phrases], names=["doc", "version", "start", "owner", "busy", "phrase"])

    return run


def _located(batch, units: Units, of, start, windows, owner, content) -> Iterator[pa.RecordBatch]:
    """Rows of phrases. Those that repeat another row of this batch are settled
    here and joined with their neighbours, so that content which fills a large
    part of the corpus is sent on about once a batch."""
    doc, version = (batch.column(x).to_numpy(zero_copy_only=False)[of] for x in ("doc", "version"))
    by = np.argsort(content, kind="stable")
    alike = content[by][1:] == content[by][:-1]
    some = by[np.r_[alike, False] | np.r_[False, alike]]
    repeated = np.zeros(len(of), bool)
    if len(some):
        place = {"doc": doc[some], "version": version[some], "start": start[some]}
        order = np.lexsort([place[x] for x in reversed(units.order)] + [owner[some], content[some]])
        some = some[order]
        opens = np.r_[True, (content[some][1:] != content[some][:-1]) | (owner[some][1:] != owner[some][:-1])]
        first = np.flatnonzero(opens)[np.cumsum(opens) - 1]
        for x in units.order:
            values = place[x][order]
            repeated[some] |= values != values[first]
    joined = repeated[1:] & repeated[:-1] & (of[1:] == of[:-1]) & (start[1:] == start[:-1] + windows[:-1])
    keep = np.flatnonzero(np.r_[True, ~joined])
    windows, repeated = np.add.reduceat(windows, keep), repeated[keep]
    doc, version, start = doc[keep], version[keep], start[keep]
    # Settled rows need no partner; a key of their own spreads them evenly.
    own = hashing.mix(version.view(np.uint64) + start.astype(np.uint64))
    owner, content = (np.where(repeated, own, x[keep]).view(np.int64) for x in (owner, content))
    columns = [doc, version, start, windows, owner, content, repeated]
    rows = pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=[x.split()[0] for x in _RUNS.split(", ")])
    # Spark holds a whole batch of what it is sent.
    for at in range(0, len(doc), SENT):
        yield rows.slice(at, SENT)
