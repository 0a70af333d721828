"""The exact nearest vectors by inner product, with Fagin's threshold algorithm.

Vectors are dealt into blocks, and every block of queries meets every block of
vectors in a task of its own. There, each dimension keeps a list of the vectors
sorted by it. A query reads its lists from their better ends, scores what it
sees, and stops once even a vector that had the best unread value in every
dimension could not reach its k-th score.

Blocks are searched in rounds, each of as many blocks as all before it. A query
brings its k-th score so far along, so later blocks stop sooner and return only
what may still be among the best: about k rows a query and round, not a block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlytics.llm.tables import written
from playlytics.sources.tables import read_table

_FOUND = "query_id LONG, vec_id LONG, score LONG"
_NO_SCORE = -(2**63)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, block: int = 2048, query_block: int = 4096) -> DataFrame:
    """The ``k`` best matches of each query, as ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers;
    ``is_query`` tells which rows are queries. Each is compared with all rows of
    other ids and equally many dimensions. Equal scores go to the smaller id. A
    query with fewer than ``k`` others gets them all. Rows without an id, a
    vector or one of its values take no part. Of rows that share an id, the one
    with the largest vector counts. Scores must fit into 64 bits.
    """
    usable = vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    one = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(F.col("vector").cast("array<long>")).alias("vector")).withColumn("size", F.size("vector"))
    one = written(one, "top-k-vectors")
    queries = written(one.where(is_query), "top-k-queries")
    blocks, query_blocks = (max(1, -(-df.count() // n)) for df, n in ((one, block), (queries, query_block)))

    def dealt(n):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(first, end):
        return F.explode(F.sequence(F.lit(first), F.lit(end - 1)))

    key = ["size", "among", "asked"]
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best, first = None, 0
    while first < blocks:
        end = min(blocks, max(1, 2 * first))
        asked = queries.withColumn("least", F.lit(_NO_SCORE))
        if best is not None:
            least = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("kth"))
            asked = queries.join(least, "vec_id", "left").withColumn("least", F.coalesce("kth", F.lit(_NO_SCORE))).drop("kth")
        left = asked.withColumn("asked", dealt(query_blocks)).withColumn("among", every(first, end))
        right = one.withColumn("among", dealt(blocks)).where(F.col("among").between(first, end - 1)).withColumn("asked", every(0, query_blocks))
        found = left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(lambda q, c: _best(q, c, k), _FOUND)
        found = found if best is None else found.unionByName(best.drop("rank"))
        best = written(found.withColumn("rank", rank).where(F.col("rank") <= k), "top-k-best")
        first = end
    return best.select("query_id", "rank", "vec_id", "score")


def _best(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of one block for each query of another, without those
    that score less than the query's ``least``."""
    if queries.empty or candidates.empty or not queries["size"].iloc[0]:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    ids, vectors = candidates["vec_id"].to_numpy(), np.stack(candidates["vector"].to_numpy())
    asked = np.stack(queries["vector"].to_numpy())
    # Products of doubles are exact up to here, and much faster than of integers.
    if float(np.abs(vectors).max()) * float(np.abs(asked).max()) * vectors.shape[1] < 2**53:
        vectors, asked = vectors.astype(float), asked.astype(float)
    lists = np.argsort(vectors, axis=0)
    values = np.take_along_axis(vectors, lists, axis=0)
    out = []
    for query_id, least, query in zip(queries["vec_id"].to_numpy(), queries["least"].to_numpy(), asked):
        seen, depth = np.zeros(len(ids), bool), 0
        best, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
        up, down = query < 0, query > 0
        while depth < len(ids):
            read, depth = depth, min(len(ids), max(4, 4 * depth))
            new = np.concatenate([lists[read:depth, up].ravel(), lists[len(ids) - depth : len(ids) - read, down].ravel()])
            fresh = np.zeros(len(ids), bool)
            fresh[new] = True
            if not (up | down).any():
                fresh[:] = True  # all scores are zero, and ids decide
            fresh &= ~seen
            seen |= fresh
            new = np.flatnonzero(fresh)
            new = new[ids[new] != query_id]
            best, scores = np.concatenate([best, new]), np.concatenate([scores, vectors[new] @ query])
            order = np.lexsort([ids[best], -scores])[:k]
            best, scores = best[order], scores[order]
            bound = values[depth - 1, up] @ query[up] + values[len(ids) - depth, down] @ query[down]
            if bound < least or len(best) == k and bound < scores[-1]:
                break
        best, scores = best[scores >= least], scores[scores >= least]
        out.append((np.full(len(best), query_id), ids[best], scores.astype(np.int64)))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    x = F.col("embedding")
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * 256))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return exact_top_k(vectors, F.col("vec_id") % 50 == 0)
