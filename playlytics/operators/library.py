"""Every listener's library of songs, kept up to date as plays arrive.

Plays are taken in by the UTC day on which they were received. A play may be
stored again on a later day, so plays are compared with those of earlier days and
those taken in before. Only new ones are kept, which is why a day can be taken in
again. However many days arrive at once, this takes one pass over their plays.

The stored library is folded anew every few days. In between, it is the last
folded one plus the plays taken in since, so a day costs no more than its plays.
One job at a time may take plays in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playlytics.operators.listening import distinct_plays, utc_day
from playlytics.sources.versioned import (
    COMMITS, commit, current_version, new_version, unsorted_partitions, version_path, write_version,
)

FOLD_DAYS = 14
_ENTRIES = ("user_id BIGINT, song_id BIGINT, first_played_at TIMESTAMP, last_played_at TIMESTAMP, plays BIGINT, "
            "rated STRUCT<played_at: TIMESTAMP, play_id: BIGINT, rating: DOUBLE>")
_PLAYS = "play_id BIGINT, user_id BIGINT, song_id BIGINT, played_at TIMESTAMP, rating DOUBLE"
_TAKEN = "version STRING, first TIMESTAMP, last TIMESTAMP"


def take_in(plays: DataFrame, state_dir: str, fold_days: int = FOLD_DAYS) -> DataFrame:
    """Add plays with a ``received_at`` to the library stored under ``state_dir``,
    day by day, and return the library."""
    spark, taken = plays.sparkSession, _taken(plays.sparkSession, state_dir)
    received_on = utc_day(F.col("received_at"))
    # Without an id or a time, plays of different days can't be told to be copies.
    apart = F.when(F.col("play_id").isNull() | F.col("played_at").isNull(), received_on)
    fresh = distinct_plays(plays.where("received_at IS NOT NULL"), apart.alias("apart"), F.min(received_on).alias("received_on")).drop("apart")
    if taken:
        # Copies of a play have the same time, which leaves most stored plays unread.
        first, last = plays.agg(F.min("played_at"), F.max("played_at")).first()
        near = [x.version for x in taken if first and x.first and x.first <= last and x.last >= first]
        known = _plays(spark, state_dir, near).where(F.col("played_at").between(first, last))
        fresh = fresh.join(known.select("play_id"), "play_id", "left_anti")
    for number, day in enumerate(_write_days(fresh, state_dir), 1):
        # A row in the list of versions makes the day's plays count.
        spark.range(1, numPartitions=1).select(*[F.lit(value).alias(name) for name, value in day.asDict().items()]).write.mode(
            "append").parquet(f"{state_dir}/plays/{COMMITS}")
        if number % fold_days == 0:
            fold(spark, state_dir)
    return library(spark, state_dir)


def _write_days(plays: DataFrame, state_dir: str) -> list[Row]:
    """Write each day's plays as a version of their own, and return these in the
    order of days."""
    spark, path, run = plays.sparkSession, f"{state_dir}/plays", new_version()
    version = F.concat_ws("-", F.lit(run), F.col("received_on").cast("string"))
    with unsorted_partitions(spark):
        plays.hint("rebalance", "received_on").withColumn("v", version).drop("received_on").write.mode("append").partitionBy("v").parquet(path)
    return (
        spark.read.schema(f"{_PLAYS}, v STRING").parquet(path).where(F.col("v").startswith(run))
        .groupBy(F.col("v").alias("version")).agg(F.min("played_at").alias("first"), F.max("played_at").alias("last"))
        .orderBy("version").collect())


def fold(spark: SparkSession, state_dir: str) -> None:
    """Write the library with all plays taken in so far as its new version."""
    taken = _taken(spark, state_dir)
    if taken:
        # Named like the last plays that it holds.
        write_version(_entries(spark, state_dir, taken), f"{state_dir}/library", taken[-1].version)
        commit(spark, f"{state_dir}/library", taken[-1].version)


def library(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(user_id, song_id, first_played_at, last_played_at, plays, rating)``.

    The rating is that of the latest play with a finite one, whenever it arrived.
    """
    return _entries(spark, state_dir, _taken(spark, state_dir)).withColumn("rating", F.col("rated.rating")).drop("rated")


def _entries(spark: SparkSession, state_dir: str, taken: list[Row]) -> DataFrame:
    folded = current_version(spark, f"{state_dir}/library")
    new = _plays(spark, state_dir, [x.version for x in taken if folded is None or x.version > folded])
    rated = F.when(F.abs("rating") < float("inf"), F.struct("played_at", "play_id", "rating"))
    entries = new.select("user_id", "song_id", F.col("played_at").alias("first_played_at"), F.col("played_at").alias("last_played_at"),
                         F.lit(1).cast("long").alias("plays"), rated.alias("rated"))
    if folded is not None:
        entries = entries.unionByName(spark.read.schema(_ENTRIES).parquet(version_path(f"{state_dir}/library", folded)))
    return entries.groupBy("user_id", "song_id").agg(
        F.min("first_played_at").alias("first_played_at"), F.max("last_played_at").alias("last_played_at"),
        F.sum("plays").alias("plays"), F.max("rated").alias("rated"))


def _taken(spark: SparkSession, state_dir: str) -> list[Row]:
    """The days taken in, in that order: the version of their plays, and the times
    of the first and the last of these."""
    if current_version(spark, f"{state_dir}/plays") is None:
        return []
    return spark.read.schema(_TAKEN).parquet(f"{state_dir}/plays/{COMMITS}").orderBy("version").collect()


def _plays(spark: SparkSession, state_dir: str, versions: list[str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], _PLAYS)
    return spark.read.schema(_PLAYS).parquet(*[version_path(f"{state_dir}/plays", v) for v in versions])
