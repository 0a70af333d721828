"""Mix sources so that each contributes a wanted number of words.

Entropy balancing: every document gets a rate, the expected number of its copies
in the mix. Among all rates that give each source its target number of words,
those nearest to 1 in relative entropy are exponential in the document's size,
``exp(tilt * size)``, cut off at the most copies allowed. Newton's method finds
each source's tilt on the convex dual; its sums run over all documents, counted
by source and size. Rates are then rounded to whole copies: a document's hash
decides, and one threshold per source is set so that the words taken meet the
target as closely as whole documents can.

Everything over documents runs as DataFrame expressions. The driver holds a few
numbers per source and nothing per document.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm.tables import WORD, documents, written

#: How closely a source's expected words meet its target, and into how many steps
#: each search for a rounding threshold divides its range.
PRECISION = 1e-9
BINS = 256


def shares(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Divide ``total`` by weight. A source stops at ``most`` times its size and
    what it leaves is divided among the others in the same way."""
    targets = {}
    rest = {s: w for s, w in weights.items() if w > 0 and sizes[s] > 0}
    while rest:
        left = total - sum(targets.values())
        unit = left / sum(rest.values())
        full = {s for s, w in rest.items() if w * unit > most * sizes[s]}
        if not full:
            targets |= {s: w * unit for s, w in rest.items()}
            break
        targets |= {s: most * sizes[s] for s in full}
        rest = {s: w for s, w in rest.items() if s not in full}
    return {s: targets.get(s, 0.0) for s in sizes}


def mix(docs: DataFrame, weigh: Callable[[list], dict], factor: float = 1.5, most: int = 2,
        source_column: str = "source", text_column: str = "text", key: list[str] | None = None) -> DataFrame:
    """Add how many copies of each document the mix takes.

    ``weigh`` gets the sources in order, null last, and returns the weight of
    each. Together the sources give ``factor`` times all words, and none more
    than ``most`` times its own. No document is taken more than ``most`` times.

    Adds ``size`` (words), ``source_size``, ``target`` and ``copies``; input
    columns of these names are replaced. Null texts and texts of blanks have
    size 0; they take no part in the balance and are not taken. A null source is
    a source of its own. ``key`` names the columns whose hash decides on
    rounding, by default all that are neither nested nor the text, so that
    reruns agree; rows equal in them are rounded alike.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    size = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD)).cast("long")
    key = key or [c for c, kind in docs.dtypes if c != text_column and "<" not in kind]
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit("copies"), *[F.col(f"`{c}`") for c in key]), 11) + 0.5) / 2.0**53
    # The documents' own columns stay apart from those worked with.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = docs.select(row, F.col(source_column).alias("source"), size.alias("size"), chance.alias("chance"))
    small = written(sized.drop("row").where("size > 0"), "mix-sizes")
    counted = written(small.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-counts")
    found = counted.groupBy("source").agg(F.sum(F.expr("size * n")).alias("words"), F.max("size").alias("longest")).collect()
    found += [row for row in docs.select(F.col(source_column).alias("source")).distinct().withColumns(
        {"words": F.lit(0), "longest": F.lit(1)}).collect() if row.source not in {x.source for x in found}]
    order = sorted((row.source for row in found), key=lambda s: (s is None, s or ""))
    sizes, longest = ({row.source: row[c] for row in found} for c in ("words", "longest"))
    targets = shares(sizes, weigh(order), factor * sum(sizes.values()), most)
    tilts = _tilts(counted, targets, sizes, longest, most)
    thresholds = _thresholds(small, targets, tilts, most)
    facts = [{"source": s, "source_size": sizes[s], "target": targets[s], "tilt": tilts[s], "threshold": thresholds[s]} for s in order]
    known = _facts(docs, facts, "source STRING, source_size LONG, target DOUBLE, tilt DOUBLE, threshold DOUBLE")
    return (
        sized.join(F.broadcast(known.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name")))
        .select("row.*", "size", "source_size", "target", F.when(F.col("size") > 0, _copies(most)).otherwise(0).cast("int").alias("copies"))
    )


def _facts(like: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """A few rows from the driver, as a table that needs no Python to read."""
    text = F.lit(json.dumps(rows))
    return like.sparkSession.range(1).select(F.inline(F.from_json(text, f"ARRAY<STRUCT<{schema.replace(' ', ': ')}>>".replace(",: ", ", "))))


def _rate(most: int) -> F.Column:
    return F.least(F.lit(float(most)), F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(50.0))))


def _priority(most: int) -> F.Column:
    """Documents round up in this order: the likelier by rate, the sooner."""
    part = _rate(most) - F.floor(_rate(most))
    return F.when(part > 0, F.col("chance") / (F.col("chance") + part))


def _copies(most: int) -> F.Column:
    return F.floor(_rate(most)) + F.coalesce(_priority(most) < F.col("threshold"), F.lit(False)).cast("int")


def _tilts(counted: DataFrame, targets: dict, sizes: dict, longest: dict, most: int) -> dict:
    """Newton's method for all sources at once, kept inside an interval that is
    known to hold the answer."""
    tilts = {s: 0.0 for s in targets}
    # At these ends even a document of one word is at the limit, or as good as gone.
    low, high = {s: -50.0 for s in targets}, {s: math.log(most) for s in targets}
    for s in targets:
        if sizes[s] and targets[s] >= most * sizes[s]:
            tilts[s] = high[s]
        elif not targets[s]:
            tilts[s] = low[s]
    todo = {s for s in targets if low[s] < tilts[s] < high[s]}
    rate, free = _rate(most), F.col("tilt") * F.col("size") < math.log(most)
    while todo:
        facts = _facts(counted, [{"name": s, "tilt": tilts[s]} for s in todo], "name STRING, tilt DOUBLE")
        sums = counted.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("name"))).groupBy("source").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("words"),
            F.sum(F.when(free, F.col("n") * F.col("size") * F.col("size") * rate)).alias("slope")).collect()
        for row in sums:
            s, over = row.source, row.words - targets[row.source]
            if abs(over) <= PRECISION * targets[s] or high[s] - low[s] < 1e-15:
                todo.discard(s)
                continue
            low[s], high[s] = (low[s], tilts[s]) if over > 0 else (tilts[s], high[s])
            step = tilts[s] - over / row.slope if row.slope else math.inf
            tilts[s] = step if low[s] < step < high[s] else (low[s] + high[s]) / 2
    return tilts


def _thresholds(small: DataFrame, targets: dict, tilts: dict, most: int) -> dict:
    """For each source, up to which priority documents get one copy more.

    Each pass sums the words of all documents in equal steps of priority and
    goes on inside the step in which the target is met.
    """
    low, width = {s: 0.0 for s in targets}, 1.0
    for last in (False, False, False, True):
        facts = _facts(small, [{"name": s, "tilt": tilts[s], "low": low[s]} for s in targets], "name STRING, tilt DOUBLE, low DOUBLE")
        step = F.floor((F.col("priority") - F.col("low")) * (BINS / width))
        bins = (
            small.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("name"))).withColumn("priority", _priority(most))
            .groupBy("source", F.greatest(F.lit(-1), F.least(F.lit(BINS), step)).alias("step"))
            .agg(F.sum(F.floor(_rate(most)) * F.col("size")).alias("whole"), F.sum("size").alias("more")).collect()
        )
        found: dict = {s: {} for s in targets}
        for row in bins:
            found[row.source][row.step] = row
        for s, mine in found.items():
            got = sum(row.whole for row in mine.values()) + (mine[-1].more if -1 in mine else 0)
            at = 0
            while at < BINS and got + (more := mine[at].more if at in mine else 0) <= targets[s]:
                got, at = got + more, at + 1
            # At the end, the step that crosses the target is taken if that is nearer.
            at += last and at < BINS and got + more - targets[s] < targets[s] - got
            low[s] += at * width / BINS
        width /= BINS
    return low


def in_turn(sources: list) -> dict:
    """Weights 3, 1 and 2 in turn."""
    return {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)}


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of one and a half times the
    corpus takes, with sources weighing 3, 1 and 2 in turn."""
    return mix(documents(spark, tables_dir), in_turn, key=["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
