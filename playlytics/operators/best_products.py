"""The items with the greatest inner products, without scoring all pairs.

Items are sorted by the length of their factors and read from the longest on. A
product is at most the two lengths multiplied, so a query is finished as soon as
its own length times that of the next item can't beat its n-th best score. Most
queries read a small part of the items.

Items travel in bands of bounded size. The first band holds the longest items,
which finishes most queries; only the others go on to the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.workdir import shared_dir

#: Items in a band, which every task holds in memory.
BAND = 1 << 20
#: Queries that are scored together, and items that they first read.
QUERIES = 256
FIRST = 512

_STATE = "id INT, features ARRAY<FLOAT>, excluded ARRAY<INT>, best ARRAY<STRUCT<id: INT, score: FLOAT>>, finished BOOLEAN"


def best_products(queries: DataFrame, items: DataFrame, n: int, band: int = BAND) -> DataFrame:
    """``(id, best)``: for each query the ``n`` items with the greatest inner
    products, best first, as ``array<struct<id, score>>``.

    ``queries`` has ``id int``, ``features array<float>`` and ``excluded
    array<int>``, items that must not be in its list (null: none); ``items`` has
    ``id int`` and ``features array<float>``. Scores are rounded to single
    precision, and equal ones go to the smaller id. A query with fewer than ``n``
    items left gets them all.
    """
    shared_dir(queries.sparkSession)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("length")
    # A row per block of some thousand items, numbered in order of their length.
    blocks = (
        items.select("id", "features", length).orderBy(F.desc("length"), "id")
        .mapInArrow(_packed, "longest DOUBLE, n LONG, ids BINARY, factors BINARY")
        .withColumn("number", F.monotonically_increasing_id()).checkpoint()
    )
    bands, size = [], band
    for number, longest, count in blocks.orderBy("number").select("number", "longest", "n").collect():
        if size + count > band:
            bands.append([number, number, longest])
            size = 0
        bands[-1][1] = number
        size += count
    bands = bands or [[0, 0, 0.0]]
    rest = queries.select("id", "features", "excluded", F.lit(None).cast("array<struct<id:int,score:float>>").alias("best"))
    parts = []
    for (first, last, _), following in zip(bands, [*bands[1:], None]):
        shared = queries.sparkSession.sparkContext.broadcast(_joined(blocks.where(F.col("number").between(first, last)).collect()))
        found = rest.mapInArrow(_search(shared, n, following[2] if following else -1.0), _STATE)
        if following:
            found = found.checkpoint()
            rest = found.where("not finished").drop("finished")
            found = found.where("finished")
        parts.append(found.select("id", "best"))
    return reduce(DataFrame.unionByName, parts)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items in order of their length to one row a batch."""
    for batch in batches:
        if batch.num_rows:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            factors = batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("length")[0].as_py()]), pa.array([len(ids)]),
                 pa.array([ids.astype(np.int32).tobytes()]), pa.array([factors.tobytes()])], names=["longest", "n", "ids", "factors"])


def _joined(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, factors and lengths of all items of some blocks, the longest first."""
    ids = np.frombuffer(b"".join(r.ids for r in rows), np.int32)
    factors = np.frombuffer(b"".join(r.factors for r in rows), np.float32).reshape(len(ids), -1 if len(ids) else 0)
    lengths = np.sqrt((factors.astype(float) ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    return ids[order], factors[order], lengths[order]


def _search(band, n: int, beyond: float):
    """Queries to the same ones with the best items up to this band. ``beyond`` is
    the greatest length of later items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, factors, lengths = band.value
        by_id = np.argsort(ids)
        for whole in batches:
            for at in range(0, whole.num_rows, QUERIES):
                batch = whole.slice(at, QUERIES)
                queries = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(float)
                found = _listed(batch.column("best"))
                # Where excluded items stand in this band.
                of, excluded = _listed(batch.column("excluded"))
                place = by_id[np.minimum(np.searchsorted(ids, excluded, sorter=by_id), len(ids) - 1)] if len(ids) else excluded
                here = ids[place] == excluded if len(ids) else np.zeros(0, bool)
                best, finished = _scan(queries, (ids, factors, lengths), (of[here], place[here]), found, n, beyond)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(x) for x in ("id", "features", "excluded")), best, pa.array(finished)],
                    names=["id", "features", "excluded", "best", "finished"])

    return run


def _listed(column: pa.Array) -> tuple[np.ndarray, ...]:
    """The row and the value, or values, of each entry of a list column."""
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten()
    parts = [values.field(i) for i in range(2)] if pa.types.is_struct(values.type) else [values]
    return np.repeat(np.arange(len(counts)), counts), *(x.to_numpy(zero_copy_only=False) for x in parts)


def _scan(queries, items, excluded, found, n: int, beyond: float) -> tuple[pa.Array, np.ndarray]:
    """Read items from the longest on until no query can improve."""
    (ids, factors, lengths), (row, item, score) = items, found
    size = np.sqrt((queries**2).sum(1))
    least = np.full(len(queries), -np.inf, np.float32)
    open_, at, step = np.arange(len(queries)), 0, max(FIRST, 2 * n)

    def trimmed(row, item, score):
        order = np.lexsort([item, -score, row])
        row, item, score = row[order], item[order], score[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < n
        row, item, score = row[keep], item[keep], score[keep]
        last = np.flatnonzero(np.arange(len(row)) - np.searchsorted(row, row) == n - 1)
        least[row[last]] = score[last]
        return row, item, score

    def unsettled(rows, length):
        # Rounding to single precision may lift a score a little above the bound.
        return rows[size[rows] * length * (1 + 1e-6) >= least[rows]]

    row, item, score = trimmed(row, item, score)
    while at < len(ids) and len(open_ := unsettled(open_, lengths[at])):
        end = min(len(ids), at + step)
        scores = (queries[open_] @ factors[at:end].T).astype(np.float32)
        where = np.full(len(queries), -1)
        where[open_] = np.arange(len(open_))
        hidden = (excluded[1] >= at) & (excluded[1] < end) & (where[excluded[0]] >= 0)
        scores[where[excluded[0][hidden]], excluded[1][hidden] - at] = -np.inf
        enough = least[open_]
        if at == 0 and end >= n:
            enough = np.maximum(enough, np.partition(scores, end - n, axis=1)[:, end - n])
        new, column = np.nonzero((scores >= enough[:, None]) & (scores > -np.inf))
        row, item, score = trimmed(np.r_[row, open_[new]], np.r_[item, ids[at + column]], np.r_[score, scores[new, column]])
        at, step = end, 2 * step
    finished = np.ones(len(queries), bool)
    if beyond >= 0:
        finished[unsettled(np.arange(len(queries)), beyond)] = False
    upto = np.searchsorted(row, np.arange(len(queries) + 1)).astype(np.int32)
    best = pa.StructArray.from_arrays([pa.array(item.astype(np.int32)), pa.array(score.astype(np.float32))], ["id", "score"])
    return pa.ListArray.from_arrays(upto, best), finished
