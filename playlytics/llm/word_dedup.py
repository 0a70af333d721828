"""Remove passages of words that occur in an earlier document.

De Bruijn compaction. Runs of one word less than a match are the nodes of a graph, and
every match length of words is an edge from its first to its last node. Only edges that
occur in several documents matter.

Texts are first cut into phrases, and equal ones are matched as wholes (see
``repeats``). The graph is built from phrases that may share edges with others. Every
edge keeps its source coordinates, the first place where it occurs. Where just one edge
leads into a node and one out of it, and both follow each other at their sources, they
belong to the same path. A path stands for a passage: it is joined with the documents
that follow it, and their words along it are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlytics.llm import hashing
from playlytics.llm.repeats import Units, document_key, repeated_spans
from playlytics.llm.tables import documents, words, written


def remove_repeated_words(docs: DataFrame, length: int = 13, gram: int = 5,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add the words that are left of each text, and the spans removed.

    A word goes if any ``length`` consecutive words around it also occur in a
    document with a smaller id. Windows are judged on the texts as given.

    Adds ``kept_words`` (array of strings) and ``removed`` (array of ``start,
    end`` word positions); input columns of these names are replaced. A null
    text has no words. A null id counts as larger than all others. Rows that
    share an id never remove each other's words.
    """
    docs = docs.drop("kept_words", "removed")
    spans = repeated_spans(docs, Units(True, length, gram, within=False), id_column, text_column,
                           lambda phrases: _along_paths(phrases, length))
    doc, version = document_key(id_column, text_column)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), doc, version)
    joined = whole.join(spans, ["doc", "version"], "left").withColumn("words", words(F.col(f"row.`{text_column}`")))
    return joined.select("row.*", _outside(F.col("words"), F.col("spans")).alias("kept_words"),
                         F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("removed"))


def _along_paths(phrases: DataFrame, length: int) -> DataFrame:
    """Where phrases follow a path whose first document is an earlier one."""
    edges = written(phrases.mapInArrow(_edges(length), "doc LONG, version LONG, start LONG, tail LONG, head LONG"), "graph-edges")
    source = F.min(F.struct("doc", "version", "start")).alias("source")
    shared = written(
        edges.groupBy("tail", "head").agg(source, F.max("doc").alias("last")).where("source.doc < last").select("tail", "head", "source.*"),
        "graph-edges")
    paths = compacted(shared).select("tail", "head", F.col("doc").alias("first"), "path")
    # Places that rise one by one along a path are one span.
    along = Window.partitionBy("doc", "version", "first", "path").orderBy("start")
    return (
        edges.join(paths, ["tail", "head"]).where("doc > first")
        .withColumn("span", F.col("start") - F.dense_rank().over(along))
        .groupBy("doc", "version", "first", "path", "span")
        .agg(F.min("start").alias("start"), (F.max("start") - F.min("start") + 1).alias("windows"))
    )


def compacted(edges: DataFrame) -> DataFrame:
    """Add ``path`` to the edges of a graph: where the first edge of the path starts.

    ``edges`` has ``tail, head``, each pair of nodes once, and its source: ``doc,
    version, start``. A path goes on through a node with one edge in and one out if
    these follow each other in one document.
    """
    ends = F.array(F.struct(F.col("tail").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")),
                   F.struct(F.col("head").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    inner = edges.select(F.inline(ends)).groupBy("node").agg(F.sum("out").alias("out"), F.sum("into").alias("into")).where(
        "out = 1 and into = 1").select(F.col("node").alias("tail"), F.lit(True).alias("inner"))
    text = Window.partitionBy("doc", "version").orderBy("start")
    goes_on = F.coalesce(F.col("inner") & (F.lag("start").over(text) == F.col("start") - 1), F.lit(False))
    return (
        edges.join(inner, "tail", "left").withColumn("opens", F.when(~goes_on, F.col("start")))
        .withColumn("path", F.last("opens", True).over(text)).drop("inner", "opens")
    )


def _edges(length: int):
    """Phrases to their edges, each with both its nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 10000):
                batch = whole.slice(low, 10000)
                codes = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("phrase")]
                bounds = np.r_[0, np.cumsum([len(x) for x in codes])]
                at, of = hashing.positions(bounds[:-1], np.diff(bounds) - length + 1)
                nodes = hashing.Spans(np.concatenate(codes)).grams(length - 1).view(np.int64)
                doc, version, start = (batch.column(x).to_numpy(zero_copy_only=False)[of] for x in ("doc", "version", "start"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (doc, version, start + at - bounds[of], nodes[at], nodes[at + 1])],
                    names=["doc", "version", "start", "tail", "head"])

    return run


def _outside(items, spans) -> F.Column:
    """The items outside the spans."""
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.size(items).cast("long")))
    gaps = F.zip_with(begins, ends, lambda a, b: F.slice(items, (a + 1).cast("int"), (b - a).cast("int")))
    return F.when(spans.isNull(), items).otherwise(F.flatten(gaps))


def word_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document and what remains."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_words(documents(spark, tables_dir)).select(
        "doc_id",
        (F.size("kept_words") + removed).cast("long").alias("n_words"),
        removed.alias("n_removed"),
        F.sha2(F.array_join("kept_words", " ").cast("binary"), 256).alias("kept_sha256"),
    )
