"""Structured Streaming jobs over arriving plays, export lines and notes.

Two kinds of output, both safe to stop and restart from their checkpoint:

* **Running results** (counts, averages, the current top listener or songs).
  The aggregation state lives in the checkpoint's state store and the query
  runs in complete mode; each micro-batch derives the result from the full
  aggregate and publishes it as a new version of a result table (see
  ``sources.versioned``). Versions are named by batch id, so a batch replayed
  after a restart supersedes its earlier attempt instead of adding to it.
* **Typed ingest** of landed export lines. Lines are classified once and
  appended through Spark's Parquet file sink, partitioned by status; the
  sink's commit log makes each batch's files visible exactly once, so a
  restart neither loses nor duplicates rows. Valid plays and quarantined
  lines are the two status partitions of that one table.

* **Hourly counts** with a time limit. Spark's state holds only hours that can still
  change, and each micro-batch appends the counts that it changed.

For large state, run with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
local disk and checkpoints it incrementally.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlytics.operators import ingest, ratings, text
from playlytics.sources.versioned import keep_files_open, publish, read_current

CHECKPOINT = "checkpoint"
RESULT = "result"
TABLE = "table"


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_result_table(aggregate: DataFrame, work_dir: str,
                       derive: Callable[[DataFrame], DataFrame] | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregation and keep ``derive(aggregate)`` published
    under ``work_dir/result`` after every micro-batch."""
    result_dir = f"{work_dir.rstrip('/')}/{RESULT}"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        # A result may read the batch twice; the aggregation should run once.
        batch.persist()
        try:
            publish(derive(batch) if derive else batch, result_dir, prefix=batch_id)
        finally:
            batch.unpersist()

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{work_dir.rstrip('/')}/{CHECKPOINT}")
        .foreachBatch(publish_batch)
    )
    return _start(writer, trigger)


def result_table(spark: SparkSession, work_dir: str, schema: str) -> DataFrame:
    """The latest published result of a running query (empty before the first batch)."""
    return read_current(spark, f"{work_dir.rstrip('/')}/{RESULT}", schema)


# Running results over a stream of plays (user_id, song_id, rating).

SONG_COUNTS_SCHEMA = "song_id INT, play_count BIGINT"
USER_AVERAGES_SCHEMA = "user_id INT, avg_rating DOUBLE, rating_count BIGINT"
TOP_USER_SCHEMA = "user_id INT, avg_rating DOUBLE"
WORD_COUNTS_SCHEMA = "word STRING, word_count BIGINT"


def _most_played(counts: DataFrame) -> DataFrame:
    top = counts.agg(F.max("play_count")).scalar()
    return counts.where(F.col("play_count") == top)


def _qualified_averages(min_ratings: int) -> Callable[[DataFrame], DataFrame]:
    def derive(totals: DataFrame) -> DataFrame:
        return totals.where(F.col("rating_count") >= min_ratings).select(
            "user_id",
            (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"),
            "rating_count",
        )

    return derive


def start_user_average_ratings(plays: DataFrame, work_dir: str,
                               min_ratings: int = ratings.MIN_RATINGS,
                               trigger: dict | None = None) -> StreamingQuery:
    """Running averages of listeners with at least ``min_ratings`` ratings."""
    return start_result_table(
        ratings.user_rating_totals(plays), work_dir, _qualified_averages(min_ratings), trigger
    )


def start_top_rating_user(plays: DataFrame, work_dir: str,
                          min_ratings: int = ratings.MIN_RATINGS,
                          trigger: dict | None = None) -> StreamingQuery:
    """Running top-averaging listener (ties to the smallest id)."""
    averages = _qualified_averages(min_ratings)

    def derive(totals: DataFrame) -> DataFrame:
        return (
            averages(totals)
            .orderBy(F.col("avg_rating").desc(), F.col("user_id").asc())
            .limit(1)
            .select("user_id", "avg_rating")
        )

    return start_result_table(ratings.user_rating_totals(plays), work_dir, derive, trigger)


def start_word_count(lines: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Running ``(word, word_count)`` over a stream of text lines."""
    return start_result_table(text.word_count(lines), work_dir, trigger=trigger)


# Plays per song and hour, over a stream of plays with their time.

#: Plays may reach the service so much later than they began.
HOURS_ALLOWED = 48
#: Plays may be stored so many hours behind others that the service received later.
HOURS_OUT_OF_ORDER = 24

HOURLY, LATE = "hourly", "late"
HOURLY_SCHEMA = "hour_start TIMESTAMP, song_id BIGINT, plays BIGINT"


def start_hourly_song_plays(plays: DataFrame, work_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Count plays per song and hour as they arrive, and set late plays aside.

    ``plays`` come in about the order of ``received_at``. One counts if it was
    received at most two days after it began, and not before; all others, whose
    player was offline for longer or had a wrong clock, go to a side table. Rows
    that share a ``play_id`` are copies of one play.

    Only plays that count move the time on after which an hour is closed, so a play
    from the future makes no other one late. Returns the two running queries.
    """
    took = F.col("received_at") - F.col("played_at")
    in_time = took.between(F.make_dt_interval(), F.make_dt_interval(hours=F.lit(HOURS_ALLOWED)))
    counts = (
        plays.where(in_time).withWatermark("played_at", f"{HOURS_ALLOWED + HOURS_OUT_OF_ORDER} hours")
        .dropDuplicatesWithinWatermark(["play_id"])
        .groupBy(F.window("played_at", "1 hour"), "song_id").agg(F.count("*").alias("plays"))
        .select(F.col("window.start").alias("hour_start"), "song_id", "plays")
    )
    late = plays.where(~in_time).withWatermark("received_at", f"{HOURS_OUT_OF_ORDER} hours").dropDuplicatesWithinWatermark(["play_id"])
    counts_dir, late_dir = (f"{work_dir.rstrip('/')}/{x}" for x in (HOURLY, LATE))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{counts_dir}/{TABLE}")

    return [
        _start(counts.writeStream.outputMode("update").option("checkpointLocation", f"{counts_dir}/{CHECKPOINT}").foreachBatch(append), trigger),
        _start(late.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{late_dir}/{CHECKPOINT}")
               .option("path", f"{late_dir}/{TABLE}"), trigger),
    ]


def hourly_song_plays(spark: SparkSession, work_dir: str) -> DataFrame:
    """The counts so far: ``(hour_start, song_id, plays)``. Counts only go up, so the
    greatest one is the latest, also if a batch was written twice after a stop."""
    changes = spark.read.schema(HOURLY_SCHEMA).parquet(f"{work_dir.rstrip('/')}/{HOURLY}/{TABLE}")
    return changes.groupBy("hour_start", "song_id").agg(F.max("plays").alias("plays"))


def late_plays(spark: SparkSession, work_dir: str, schema: str) -> DataFrame:
    """The plays set aside so far, once each, with their columns unchanged."""
    return spark.read.schema(schema).parquet(f"{work_dir.rstrip('/')}/{LATE}/{TABLE}")


# Typed ingest of landed export lines.

def start_ingest_play_lines(lines: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving line's classification to the ingest table:
    valid plays and malformed lines, partitioned by status. The session's later
    writes may keep a few files open at a time, as this one does."""
    writer = (
        ingest.classified_lines(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("status")
        .option("checkpointLocation", f"{work_dir.rstrip('/')}/{CHECKPOINT}")
        .option("path", f"{work_dir.rstrip('/')}/{TABLE}")
    )
    keep_files_open(lines.sparkSession)
    return _start(writer, trigger)


def _ingest_table(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema(ingest.CLASSIFIED_SCHEMA).parquet(f"{work_dir.rstrip('/')}/{TABLE}")


def ingested_plays(spark: SparkSession, work_dir: str) -> DataFrame:
    """The typed plays committed so far: ``(file_name, line_no, user_id, song_id, rating)``."""
    return ingest.valid_plays(_ingest_table(spark, work_dir))


def quarantined_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """The malformed lines committed so far: ``(file_name, line_no, value)``."""
    return ingest.quarantined_lines(_ingest_table(spark, work_dir))
