"""Score the quality of texts with a kernel model fitted on labelled documents.

Statistics of the whole text are mapped to random Fourier features, whose inner
products approximate a Gaussian kernel. A ridge regression on them needs only
sums over rows, which every task adds up for itself. The sums are kept for a few
folds of the rows, so each fold can be scored by a model that has not seen it.
These scores calibrate the final ones by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm import hashing
from playlytics.llm.tables import documents, written
from playlytics.sources.tables import read_table

FEATURES = 384
FOLDS = 5
RIDGE = 1e-3
#: About how many labelled documents a model learns from at most.
SAMPLE = 50_000
#: Raw scores are calibrated in equal steps between these bounds.
STEPS, LEAST, MOST = 512, -0.5, 1.5

#: Groups of bytes whose shares of a text are measured.
_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".", b",;:", b"!?", b"|", b"#$%&*+=@^~<>\\/_`", b"'\"()[]{}-"]
_GROUP = np.full(256, len(_GROUPS))
for _i, _group in enumerate(_GROUPS):
    _GROUP[list(_group)] = _i


def _statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: what bytes it has, how long and how varied
    its words are, and how much it repeats itself."""
    rows = []
    for _, data, bounds in hashing.slices(column):
        n, size = len(bounds) - 1, np.diff(bounds)
        of = np.repeat(np.arange(n), size)
        shares = np.bincount(of * 12 + _GROUP[data], minlength=12 * n).reshape(n, 12) / np.maximum(size, 1)[:, None]
        codes, ends = hashing.word_codes(data, bounds, lower=True)
        words = np.diff(ends)
        word_of = np.repeat(np.arange(n), words)
        order = np.lexsort([codes, word_of])
        fresh = np.r_[True, (codes[order][1:] != codes[order][:-1]) | (word_of[1:] != word_of[:-1])][: len(codes)]
        distinct = np.bincount(word_of[order][fresh], minlength=n)
        runs = np.diff(np.r_[np.flatnonzero(fresh), len(codes)])
        most = np.zeros(n)
        np.maximum.at(most, word_of[order][fresh], runs)
        same = np.bincount(word_of[1:][(codes[1:] == codes[:-1]) & (word_of[1:] == word_of[:-1])], minlength=n)
        some = np.maximum(words, 1)
        rows.append(np.column_stack([
            np.sqrt(shares), np.log1p(size), np.log1p(size / some), np.log1p(distinct) / np.log1p(some),
            distinct / some, same / some, most / some]))
    return np.concatenate(rows) if rows else np.zeros((0, 18))


def statistics(text: Column) -> Column:
    """The statistics of a text column as an array column."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        found = _statistics(texts)
        return pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1]).cast(pa.list_(pa.float64()))

    return measure(text)


@dataclass
class QualityModel:
    """Everything that scoring needs; its size does not depend on the data."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        x = np.clip((x - self.center) / self.scale, -6, 6)
        directions = random.normal(size=(x.shape[1], FEATURES)) / np.sqrt(x.shape[1])
        waves = np.cos(x @ directions + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(x))])

    def score(self, x: np.ndarray) -> np.ndarray:
        raw = self.features(x) @ self.weights
        return np.clip(np.interp(raw, np.linspace(LEAST, MOST, STEPS), self.levels), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows of ``stats`` (from ``statistics``), ``label`` (0 or 1) and
    ``fold`` (from 0 to ``FOLDS - 1``). Without rows, every score is one half."""
    each = [F.avg(F.get("stats", F.lit(i))).alias(f"m{i}") for i in range(18)]
    spread = [F.stddev_pop(F.get("stats", F.lit(i))).alias(f"s{i}") for i in range(18)]
    row = labelled.agg(F.count("*").alias("n"), *each, *spread).first()
    if not row.n:
        return QualityModel(np.zeros(18), np.ones(18), np.zeros(FEATURES + 1), np.full(STEPS, 0.5))
    model = QualityModel(np.array(row[1:19]), np.array(row[19:]) + 1e-6, np.zeros(FEATURES + 1), np.zeros(STEPS))
    size = FEATURES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            x, y = model.features(_matrix(batch.column("stats"))), batch.column("label").to_numpy(zero_copy_only=False)
            fold = batch.column("fold").to_numpy(zero_copy_only=False)
            for k in range(FOLDS):
                mine = x[fold == k]
                total[k] += mine.T @ np.column_stack([mine, y[fold == k]])
        yield rows({i: x for i, x in enumerate(total.reshape(-1, size + 1))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, values in zip(batch.column("i").to_pylist(), batch.column("sums")):
                total[i] = total.get(i, 0) + np.frombuffer(values.as_buffer())
        yield rows(total)

    def rows(values: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(values), pa.int32()), pa.array([x.tobytes() for x in values.values()], pa.binary())], names=["i", "sums"])

    schema = "i INT, sums BINARY"
    parts = np.zeros((FOLDS * size, size + 1))
    for got in labelled.mapInArrow(sums, schema).repartition("i").mapInArrow(add, schema).collect():
        parts[got.i] = np.frombuffer(got.sums)
    parts = parts.reshape(FOLDS, size, size + 1)

    def solve(total: np.ndarray) -> np.ndarray:
        ridge = np.eye(size) * RIDGE * max(1.0, total[-1, size - 1]) / FEATURES
        ridge[-1, -1] = 1e-9
        return np.linalg.solve(total[:, :size] + ridge, total[:, size])

    model.weights = solve(parts.sum(0))
    others = [solve(parts.sum(0) - parts[k]) for k in range(FOLDS)]

    @F.arrow_udf("int")
    def step(stats: pa.Array, fold: pa.Array) -> pa.Array:
        x, fold = model.features(_matrix(stats)), fold.to_numpy(zero_copy_only=False)
        raw = np.einsum("ij,ij->i", x, np.array(others)[fold])
        return pa.array(np.clip(np.rint((raw - LEAST) / (MOST - LEAST) * (STEPS - 1)), 0, STEPS - 1).astype(np.int32))

    counted = labelled.groupBy(step("stats", "fold").alias("step")).agg(F.sum("label").alias("good"), F.count("*").alias("n"))
    model.levels = _isotonic(sorted((r.step, float(r.good), float(r.n)) for r in counted.collect()))
    return model


def _isotonic(counts: list[tuple[int, float, float]]) -> np.ndarray:
    """The best rising fit to the share of good rows, at every step."""
    pools: list[list[float]] = []
    for step, good, n in counts:
        pools.append([good, n, step * n])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.interp(np.arange(STEPS), [s / n for _, n, s in pools], [g / n for g, n, _ in pools])


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, least: float = 0.3, sample: int = SAMPLE) -> DataFrame:
    """Add ``score``, the chance that a document of this kind is good, and
    ``predicted``, 1 if that is ``least`` or more; input columns of these names
    are replaced.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1, others are left out), and
    ``learn`` tells from the id which of them to learn from. Scores come from the
    text alone. Null texts are empty. Labels without a document are left out; if
    an id has several labels the best counts. Of more than ``sample`` labelled ids,
    about so many are learned from, chosen by their hashes, so that their list is
    small enough to send to every task and no text is shuffled to find them.
    """
    docs = docs.drop("score", "predicted")
    known = labels.where(learn & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    chosen = known.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= sample / max(sample, known.count(), 1))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        statistics(F.coalesce("text", F.lit(""))).alias("stats"), "label",
        F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold"))
    model = fit_quality(written(labelled, "quality-sample"))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_statistics(texts)))

    return docs.withColumn("score", score(F.coalesce("text", F.lit("")))).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))


def held_out() -> Column:
    """One document in five, chosen by its id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    scored = score_quality(documents(spark, tables_dir).select("doc_id", "text"), read_table(spark, tables_dir, "labels"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
