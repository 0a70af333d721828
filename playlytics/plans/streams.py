"""Streaming jobs run over a tables folder until every arrived file is done.

Each job watches the tables folder for its table's Parquet files, processes
what has arrived (``availableNow``), and returns the result table it keeps.
Its checkpoint and result live in ``work_dir`` (a fresh folder in the shared
checkpoint folder by default); running it again on the same ``work_dir``
resumes from the checkpoint and picks up only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.sources.files import stream_landed_lines
from playlytics.sources.tables import (
    PLAY_LOG,
    PLAY_LOG_LINES,
    PLAY_LOG_LINES_SCHEMA,
    PLAY_LOG_SCHEMA,
    TEXT_LINES,
    TEXT_LINES_SCHEMA,
    TIMED_PLAYS,
    TIMED_PLAYS_SCHEMA,
    stream_table,
)
from playlytics.streaming import queries as sq
from playlytics.workdir import new_run_dir

UNTIL_CAUGHT_UP = {"availableNow": True}
# Files per micro-batch: bounded, so a backlog is worked off in batches of
# predictable size.
FILES_PER_BATCH = 64


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, PLAY_LOG, PLAY_LOG_SCHEMA, FILES_PER_BATCH)


def _run(query) -> None:
    query.awaitTermination()


def stream_song_play_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_run_dir(spark, "stream-song-play-counts")
    _run(sq.start_song_play_counts(_plays(spark, tables_dir), work_dir, UNTIL_CAUGHT_UP))
    return sq.result_table(spark, work_dir, sq.SONG_COUNTS_SCHEMA)


def stream_most_played_songs(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_run_dir(spark, "stream-most-played-songs")
    _run(sq.start_most_played_songs(_plays(spark, tables_dir), work_dir, UNTIL_CAUGHT_UP))
    return sq.result_table(spark, work_dir, sq.SONG_COUNTS_SCHEMA)


def stream_user_average_ratings(spark: SparkSession, tables_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_run_dir(spark, "stream-user-average-ratings")
    _run(sq.start_user_average_ratings(_plays(spark, tables_dir), work_dir, trigger=UNTIL_CAUGHT_UP))
    return sq.result_table(spark, work_dir, sq.USER_AVERAGES_SCHEMA)


def stream_top_rating_user(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_run_dir(spark, "stream-top-rating-user")
    _run(sq.start_top_rating_user(_plays(spark, tables_dir), work_dir, trigger=UNTIL_CAUGHT_UP))
    return sq.result_table(spark, work_dir, sq.TOP_USER_SCHEMA)


def stream_word_count(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_run_dir(spark, "stream-word-count")
    lines = stream_table(spark, tables_dir, TEXT_LINES, TEXT_LINES_SCHEMA, FILES_PER_BATCH)
    _run(sq.start_word_count(lines, work_dir, UNTIL_CAUGHT_UP))
    return sq.result_table(spark, work_dir, sq.WORD_COUNTS_SCHEMA)


def stream_hourly_song_plays(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Plays per song and hour. Late plays are in ``streaming.queries.late_plays``
    of the same ``work_dir``."""
    work_dir = work_dir or new_run_dir(spark, "stream-hourly-song-plays")
    plays = stream_table(spark, tables_dir, TIMED_PLAYS, TIMED_PLAYS_SCHEMA, FILES_PER_BATCH)
    for query in sq.start_hourly_song_plays(plays, work_dir, UNTIL_CAUGHT_UP):
        _run(query)
    return sq.hourly_song_plays(spark, work_dir)


def stream_ingest_play_lines(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_run_dir(spark, "stream-ingest")
    lines = stream_table(spark, tables_dir, PLAY_LOG_LINES, PLAY_LOG_LINES_SCHEMA, FILES_PER_BATCH)
    _run(sq.start_ingest_play_lines(lines, work_dir, UNTIL_CAUGHT_UP))
    return sq.ingested_plays(spark, work_dir)


def stream_export_files(spark: SparkSession, landing_dir: str, work_dir: str,
                        trigger: dict | None = None, files_per_batch: int | None = None):
    """Start continuous ingest of raw export files landing in ``landing_dir``:
    each new file is read whole, split into numbered lines and classified;
    valid plays and malformed lines are appended to the ingest table under
    ``work_dir``. Returns the running query."""
    lines = stream_landed_lines(spark, landing_dir, files_per_batch)
    return sq.start_ingest_play_lines(lines, work_dir, trigger)


# Expected-result SQL (DuckDB, tables as views under their names).

STREAM_HOURLY_SONG_PLAYS_SQL = """
SELECT date_trunc('hour', played_at) AS hour_start, song_id, COUNT(DISTINCT play_id) AS plays
FROM timed_plays WHERE received_at BETWEEN played_at AND played_at + INTERVAL 48 HOUR
GROUP BY 1, 2
"""

STREAM_USER_AVERAGE_RATINGS_SQL = """
SELECT user_id, SUM(rating) / COUNT(rating) AS avg_rating, COUNT(rating) AS rating_count
FROM play_log WHERE user_id IS NOT NULL AND rating IS NOT NULL
GROUP BY user_id HAVING COUNT(rating) >= 10
"""

