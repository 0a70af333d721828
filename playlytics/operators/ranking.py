"""Top-k with ties, without a global sort.

``rank = 1 + number of rows with a strictly greater value``. Rows with rank at
most ``n`` are exactly those whose value is at least the ``n``-th greatest
value, so the cut is found with a bounded top-``n`` (``TakeOrderedAndProject``)
and the rows are kept with a plain filter against that scalar. Ranks are then
computed over the at most ``n`` distinct values above the cut, a table whose
size is bounded by ``n`` whatever the data.

Spark orders NaN above every number and treats NaN values as equal, which is
the ranking the reports want.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlytics.workdir import shared_dir

# Hash buckets a key's rows are split into before its top n is taken.
TOP_N_BUCKETS = 64


def top_with_ties(df: DataFrame, value: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose ``value`` ranks within the top ``n``, ties at the cut
    included, with their rank. Rows with a null ``value`` are not ranked."""
    ranked = df.where(F.col(value).isNotNull())
    cut = ranked.select(value).orderBy(F.col(value).desc()).limit(n).agg(F.min(value)).scalar()
    kept = ranked.where(F.col(value) >= cut)
    # At most n distinct values pass the cut, so this window sees at most n rows.
    levels = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        value,
        (F.lit(1) + F.coalesce(F.sum("_ties").over(above), F.lit(0))).cast("int").alias(rank_col),
    )
    return kept.join(F.broadcast(levels), on=value, how="inner")


def top_n_per_key(df: DataFrame, key: str, order: list[Column], n: int, by: str,
                  rank_col: str = "rank", buckets: int = TOP_N_BUCKETS) -> DataFrame:
    """The first ``n`` rows of each ``key`` in ``order`` (a total order), with
    their 1-based ``rank_col``.

    Taken in two stages so that no task ranks all rows of one key: first the
    top ``n`` within each (key, hash bucket of ``by``), then the top ``n`` of
    those at most ``n * buckets`` survivors per key. Every row of a key's top
    ``n`` is in the top ``n`` of its own bucket, so the result is exact.
    """
    bucket = F.pmod(F.xxhash64(F.col(by)), F.lit(buckets))
    first = Window.partitionBy(F.col(key), bucket).orderBy(*order)
    survivors = df.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n).drop("_r")
    final = Window.partitionBy(key).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final).cast("int")).where(
        F.col(rank_col) <= n
    )


def numbered(values: DataFrame, column: str) -> DataFrame:
    """``(column, number)``: the distinct values of a column with numbers from 0 up
    in their order, as ``int``.

    Values are sorted over all tasks. Each numbers its own part, to which the
    numbers of values in earlier parts are added.
    """
    shared_dir(values.sparkSession)
    placed = values.select(column).distinct().orderBy(column).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of a place tell its part.
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return placed.withColumn("part", part).join(parts, "part").select(column, (F.col("before") + within).cast("int").alias("number"))
