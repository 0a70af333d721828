"""Find passages that repeat themselves at once, and cut them down to one round.

A run is a stretch of words with a period: each word equals the one a period
later, for at least two periods. Such stretches come from stuck generators and
from copied menus or tables. Every run ends in a square, two equal halves, that
cannot move one word to the right. These squares are found in the text's suffix
array:

1. Suffixes are sorted by doubling. The ranks of each step tell whether any two
   stretches of 1, 2, 4, ... words are equal.
2. Each entry of the list of longest common prefixes splits an interval of the
   suffix array in two. If two suffixes from both sides lie exactly as far apart
   as their common prefix is long, a square starts at the first of them. Only the
   suffixes of the smaller side are tried, so all entries together take
   n log n steps, and no tree is built.
3. Squares move left as far as they can. Those that then cover the same words are
   one run, with the smallest of their periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from playlytics.llm import hashing
from playlytics.llm.suffixes import sorted_suffixes

#: Suffixes that are tried at a time, to bound memory.
TRIED = 1 << 20


def collapse_runs(docs: DataFrame, least: int = 12, text_column: str = "text") -> DataFrame:
    """Add each text's runs of at least ``least`` words and what is left of it.

    Words are separated by ASCII blanks and compare as they are. Adds

    * ``n_words``;
    * ``runs``: ``start, length, period`` in words, by start and then period. A run
      can't be made longer without losing its period, the smallest it has, and
      holds it at least twice. Runs may overlap.
    * ``collapsed``: the text's words, joined by one space, without those that lie
      behind the first period of any run.

    Input columns of these names are replaced. A null, empty or blank text has no
    words, no runs and an empty ``collapsed``. Each row is worked on by itself, so
    repeated rows and null ids make no difference. A text needs up to about 150
    bytes of memory a word.
    """
    docs = docs.drop("n_words", "runs", "collapsed")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            for first, data, bounds in hashing.slices(text):
                yield _collapsed(batch.column("row").slice(first, len(bounds) - 1), data, bounds, least)

    found = StructType().add("start", "long").add("length", "long").add("period", "long")
    schema = StructType().add("row", docs.schema).add("n_words", "long").add("runs", ArrayType(found)).add("collapsed", "string")
    return docs.select(row, F.col(text_column).alias("text")).mapInArrow(run, schema).select(
        "row.*", "n_words", "runs", "collapsed")


def _collapsed(rows: pa.Array, data: np.ndarray, bounds: np.ndarray, least: int) -> pa.RecordBatch:
    texts = [data[low:high].tobytes().split() for low, high in zip(bounds[:-1], bounds[1:])]
    counts = np.array([len(x) for x in texts], np.int64)
    ends = np.cumsum(counts)
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for words in texts for w in words), np.int64, ends[-1])
    of = np.repeat(np.arange(len(texts)), counts)
    start, length, period = runs_of(of * len(known) + codes, ends[of], least)
    # Words behind a run's first period, counted up where it begins and down where it ends.
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    keep, text_of = np.cumsum(edges[:-1]) == 0, of[start]
    collapsed = []
    for words, low, high in zip(texts, ends - counts, ends):
        if not keep[low:high].all():
            words = [w for w, k in zip(words, keep[low:high].tolist()) if k]
        collapsed.append(b" ".join(words))
    upto = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
    found = pa.StructArray.from_arrays(
        [pa.array(x) for x in (start - (ends - counts)[text_of], length, period)], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [rows, pa.array(counts), pa.ListArray.from_arrays(upto, found), pa.array(collapsed, pa.binary()).cast(pa.string())],
        names=["row", "n_words", "runs", "collapsed"])


def runs_of(symbols: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs of ``least`` symbols or more, in order.

    Texts stand one behind the other and share no symbol; ``ends`` tells for
    each symbol where its text ends.
    """
    order, levels = sorted_suffixes(symbols, ends)
    place = np.empty(len(order) + 1, np.int64)
    place[order], place[-1] = np.arange(len(order)), -1
    shared = np.zeros(len(order), np.int64)
    _stretch(levels, order[:-1], order[1:], shared[1:])
    squares = [np.zeros((3, 0), np.int64)]
    for at, period in _squares(order, place, shared):
        moved = np.zeros(len(at), np.int64)
        _stretch(levels, at, at + period, moved, back=True)
        long = moved + 2 * period >= least
        squares.append(np.stack([at - moved, moved + 2 * period, period])[:, long])
    runs = np.concatenate(squares, axis=1)
    runs = runs[:, np.lexsort(runs[[2, 1, 0]])]
    first = np.ones(runs.shape[1], bool)
    first[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(0)
    start, length, period = runs[:, first]
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def _stretch(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, out: np.ndarray, back: bool = False) -> None:
    """How many symbols are equal from ``a`` and ``b`` on, or before them."""
    for level in reversed(range(len(levels))):
        width, ranks = 1 << level, levels[level]
        if back:
            x, y = a - out - width, b - out - width
            out += width * ((x >= 0) & (ranks[np.maximum(x, 0)] == ranks[np.maximum(y, 0)]))
        else:
            out += width * (ranks[a + out] == ranks[b + out])


def _squares(order: np.ndarray, place: np.ndarray, shared: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and half length of squares that can't move to the right."""
    low, high = _sides(shared)
    splits = np.flatnonzero(shared)
    low, high, depth = low[splits], high[splits], shared[splits]
    left = splits - low <= high - splits
    begin, count = np.where(left, low, splits), np.where(left, splits - low, high - splits)
    other, beyond = np.where(left, splits, low), np.where(left, high, splits)
    upto = np.cumsum(count)
    at = 0
    while at < len(splits):
        last = max(at + 1, int(np.searchsorted(upto, upto[at] + TRIED)))
        slots, of = hashing.positions(begin[at:last], count[at:last])
        suffix, of = order[slots], of + at
        for start, partner in ((suffix, suffix + depth[of]), (suffix - depth[of], suffix - depth[of])):
            inside = (partner >= 0) & (partner < len(order))
            found = place[np.where(inside, partner, -1)]
            hit = (found >= other[of]) & (found < beyond[of])
            yield start[hit], depth[of[hit]]
        at = last


def _sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, where the interval that it splits begins and ends: at the
    last smaller entry before it and the next one after it that is not larger."""
    low, high = [0] * len(shared), [len(shared)] * len(shared)
    values, open_ = shared.tolist(), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] >= value:
            high[open_.pop()] = i
        if open_:
            low[i] = open_[-1]
        open_.append(i)
    return np.array(low, np.int64), np.array(high, np.int64)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document of ``collapse_runs``, its number of runs, the longest one (the
    first of equals) and checksums of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
