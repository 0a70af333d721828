"""Compress vectors to a few bytes each, with codebooks learned from all of them.

Vectors are cut into equal parts, and every part position has its own codebook.
A part is stored as the number of the nearest entry. Codebooks are learned in
rounds: assign all parts, then move each entry to the mean of its parts.

Both sides of an assignment are kept in trees. Vectors are put in blocks once, and
for every part position a block has a tree of boxes with the count and the sum of
the parts inside. The entries form a tree as well. Going down both together, the
least and the greatest distance between two boxes rule entries out; where only one
is left, it takes the whole box, and the cached sum stands for all its parts. Only
parts in leaves that stay uncertain are compared one by one.

All numbers are whole, so results don't depend on how the work is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from playlytics.llm.hashing import positions
from playlytics.llm.tables import written
from playlytics.sources.tables import read_table

#: Vectors in a block, and the most parts in a leaf of its trees.
BLOCK = 4096
LEAF = 16


@dataclass
class Tree:
    """Boxes around ranges of points. Level i cuts all points into 2**i ranges."""

    order: np.ndarray
    points: np.ndarray
    lows: list[np.ndarray]
    highs: list[np.ndarray]
    sums: list[np.ndarray]

    @staticmethod
    def bounds(size: int, level: int) -> np.ndarray:
        return np.arange((1 << level) + 1) * size >> level

    @staticmethod
    def levels(size: int, leaf: int) -> int:
        return (-(-size // leaf) - 1).bit_length()

    @classmethod
    def grow(cls, points: np.ndarray, leaf: int) -> Tree:
        """Halve each range at the middle of its widest dimension."""
        size, order, most = len(points), np.arange(len(points)), cls.levels(len(points), leaf)
        for depth in range(most):
            begins = cls.bounds(size, depth)
            widest = (np.maximum.reduceat(points[order], begins[:-1]) - np.minimum.reduceat(points[order], begins[:-1])).argmax(1)
            of = np.repeat(np.arange(1 << depth), np.diff(begins))
            order = order[np.lexsort([points[order, widest[of]], of])]
        return cls.over(order, points[order], most)

    @classmethod
    def over(cls, order: np.ndarray, points: np.ndarray, depth: int) -> Tree:
        begins = cls.bounds(len(points), depth)[:-1]
        levels = [[x.reduceat(points, begins)] for x in (np.minimum, np.maximum, np.add)]
        for _ in range(depth):
            for join, level in zip((np.minimum, np.maximum, np.add), levels):
                level.insert(0, join(level[0][::2], level[0][1::2]))
        return cls(order, points, *levels)

    @property
    def depth(self) -> int:
        return len(self.lows) - 1


def assigned(tree: Tree, entries: Tree) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The nearest entry of every point, ties to the entry of lower number.

    Yields ranges of points that share an entry: begin, end, entry, sum.
    """
    size, numbers = len(tree.points), entries.order
    node, entry, level, entry_level = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    while True:
        # Rows are pairs of boxes, in order of the box of points.
        low, high = tree.lows[level][node], tree.highs[level][node]
        entry_low, entry_high = entries.lows[entry_level][entry], entries.highs[entry_level][entry]
        least = (np.maximum(0, np.maximum(low - entry_high, entry_low - high)) ** 2).sum(1)
        greatest = (np.maximum(high - entry_low, entry_high - low) ** 2).sum(1)
        first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        rows = np.diff(np.r_[first, len(node)])
        near = least <= np.repeat(np.minimum.reduceat(greatest, first), rows)
        node, entry = node[near], entry[near]
        if entry_level == entries.depth:
            first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            alone = first[np.diff(np.r_[first, len(node)]) == 1]
            begins = Tree.bounds(size, level)
            yield begins[node[alone]], begins[node[alone] + 1], numbers[entry[alone]], tree.sums[level][node[alone]]
            node, entry = np.delete(node, alone), np.delete(entry, alone)
            if level == tree.depth:
                break
        if not len(node):
            return
        if entry_level < entries.depth:
            node, entry = np.repeat(node, 2), np.stack([2 * entry, 2 * entry + 1], 1).reshape(-1)
            entry_level += 1
        if level < tree.depth:
            node, entry = np.concatenate([2 * node, 2 * node + 1]), np.tile(entry, 2)
            by = np.argsort(node, kind="stable")
            node, entry = node[by], entry[by]
            level += 1
    if not len(node):
        return
    begins = Tree.bounds(size, level)
    point, of = positions(begins[node], begins[node + 1] - begins[node])
    open_, row = np.unique(point, return_inverse=True)
    distances = np.full((len(open_), len(numbers)), np.iinfo(np.int64).max)
    distances[row, numbers[entry[of]]] = ((tree.points[point] - entries.points[entry[of]]) ** 2).sum(1)
    yield open_, open_ + 1, distances.argmin(1), tree.points[open_]


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Add ``codes`` and ``error`` to rows of ``vec_id`` and ``vector``, an array
    of whole numbers, and return them with the codebooks.

    ``codes`` holds the number of the nearest entry of each part, ``error`` the
    squared distance to what the codes stand for; input columns of these names
    are replaced. Codebooks have the shape parts x entries x length of a part.
    They start from the rows with the smallest ids, and their means are rounded
    down. An entry without parts stays as it is. Equal distances go to the entry
    of lower number.

    Vectors that are null, empty or hold a null take no part and have no row; nor do those
    of another length than the first one's. Repeated rows each count. Null ids come
    last, and rows of one id start in order of their vectors. With fewer rows than
    ``entries`` there are just so many entries, and an empty table gives an empty
    result. Squared distances and sums must fit into 64 bits.
    """
    vectors = vectors.drop("codes", "error")
    usable = vectors.where("size(vector) > 0 and not exists(vector, x -> x is null)")
    start = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    length = len(start[0].vector) if start else 0
    if length % parts:
        raise ValueError(f"vectors of {length} numbers can't be cut into {parts} equal parts")
    start = [x.vector for x in start if len(x.vector) == length]
    books = np.array(start, np.int64).reshape(len(start), parts, length // parts).transpose(1, 0, 2)
    row = F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row")
    blocks = written(
        usable.where(F.size("vector") == length).select(row, F.col("vector").cast("array<long>").alias("vector"))
        .mapInArrow(_planted(parts), StructType().add("rows", ArrayType(vectors.schema)).add("orders", "binary").add("points", "binary")),
        "vector-trees")
    for _ in range(rounds if length else 0):
        found = blocks.select("orders", "points").mapInArrow(_summed(books), "part INT, entry INT, place INT, n LONG, total LONG")
        # As many rows as the codebooks have numbers.
        for part, entry, place, n, total in (
                found.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()):
            books[part, entry, place] = total // n
    codes = StructType().add("codes", ArrayType(IntegerType())).add("error", "long")
    coded = blocks.mapInArrow(_coded(books), StructType().add("rows", ArrayType(vectors.schema)).add("found", ArrayType(codes)))
    pairs = coded.select(F.inline(F.arrays_zip("rows", "found"))).select("rows.*", "found.codes", "found.error")
    return pairs, books


def _planted(parts: int):
    """Vectors to blocks with a tree for every part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, parts, -1)
                if not vectors.size:
                    continue
                trees = [Tree.grow(vectors[:, i], LEAF) for i in range(parts)]
                orders, points = (np.stack([getattr(t, x) for t in trees]).astype(kind).tobytes()
                                  for x, kind in (("order", np.int32), ("points", np.int64)))
                rows = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("row"))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array([orders], pa.binary()), pa.array([points], pa.binary())], names=["rows", "orders", "points"])

    return run


def _trees(batch: pa.RecordBatch, parts: int) -> Iterator[list[Tree]]:
    """The trees of each block. Their upper boxes follow from the leaves."""
    for orders, points in zip(batch.column("orders"), batch.column("points")):
        orders = np.frombuffer(orders.as_buffer(), np.int32).reshape(parts, -1)
        points = np.frombuffer(points.as_buffer(), np.int64).reshape(*orders.shape, -1)
        yield [Tree.over(o, p, Tree.levels(len(o), LEAF)) for o, p in zip(orders, points)]


def _entry_trees(books: np.ndarray) -> list[Tree]:
    """A tree for each codebook, with an entry in every leaf. Copies fill up the
    last level; having higher numbers than their originals, they get no parts."""
    size = books.shape[1]
    return [Tree.grow(book[np.arange(1 << (size - 1).bit_length()) % size], 1) for book in books if size]


def _summed(books: np.ndarray):
    """Blocks to the count and sum of what each entry is nearest to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        entries = _entry_trees(books)
        for batch in batches:
            for trees in _trees(batch, len(books)):
                for part, tree in enumerate(trees):
                    for begin, end, entry, total in assigned(tree, entries[part]):
                        np.add.at(counts[part], entry, end - begin)
                        np.add.at(sums[part], entry, total)
        part, entry, place = (x.reshape(-1) for x in np.indices(books.shape))
        n = np.repeat(counts.reshape(-1), books.shape[2])
        columns = [pa.array(x[n > 0]) for x in (part.astype(np.int32), entry.astype(np.int32), place.astype(np.int32), n, sums.reshape(-1))]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", "place", "n", "total"])

    return run


def _coded(books: np.ndarray):
    """Blocks to the codes and errors of their vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _entry_trees(books)
        for batch in batches:
            for i, trees in enumerate(_trees(batch, len(books))):
                codes = np.empty((len(trees[0].order), len(books)), np.int32)
                error = np.zeros(len(codes), np.int64)
                for part, tree in enumerate(trees):
                    nearest = np.empty(len(codes), np.int32)
                    for begin, end, entry, _ in assigned(tree, entries[part]):
                        at, of = positions(begin, end - begin)
                        nearest[at] = entry[of]
                    codes[tree.order, part] = nearest
                    error[tree.order] += ((tree.points - books[part][nearest]) ** 2).sum(1)
                lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * len(books), codes.reshape(-1))
                found = pa.StructArray.from_arrays([lists, pa.array(error)], ["codes", "error"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rows").slice(i, 1), pa.ListArray.from_arrays(pa.array([0, len(codes)], pa.int32()), found)],
                    names=["rows", "found"])

    return run


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight codes of a sixteen-entry codebook each, with its
    error and that of all embeddings of its label."""
    x = F.col("embedding")
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * 4096))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select("vec_id", "label", whole.alias("vector"))
    coded, books = compress(vectors)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    rows = written(coded.select(
        "vec_id", "label", F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"), "error"),
        "vector-codes")
    labels = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
