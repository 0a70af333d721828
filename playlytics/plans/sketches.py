"""Approximate profiles of the play log and the notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import sketches
from playlytics.sources.tables import play_log, text_lines


def approx_distinct_listeners_per_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_listeners_per_song(play_log(spark, tables_dir))


def approx_distinct_songs_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_songs_per_user(play_log(spark, tables_dir))


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_users(play_log(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_words(text_lines(spark, tables_dir))


def approx_median_rating_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_median_rating_per_user(play_log(spark, tables_dir))


def approx_heavy_hitter_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitter_songs(play_log(spark, tables_dir))


# Exact counterparts (DuckDB, tables as views under their names); the tests
# check the estimates against them within the allowed error.

EXACT_LISTENERS_PER_SONG_SQL = """
SELECT song_id, COUNT(DISTINCT user_id) AS listeners FROM play_log
WHERE song_id IS NOT NULL GROUP BY song_id
"""

EXACT_SONGS_PER_USER_SQL = """
SELECT user_id, COUNT(DISTINCT song_id) AS songs FROM play_log
WHERE user_id IS NOT NULL GROUP BY user_id
"""

EXACT_DISTINCT_USERS_SQL = """
SELECT COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT song_id) AS songs, COUNT(*) AS plays
FROM play_log
"""

HEAVY_HITTER_SONG_COUNTS_SQL = """
SELECT song_id, COUNT(*) AS plays,
       COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () AS share
FROM play_log WHERE song_id IS NOT NULL GROUP BY song_id
"""

SORTED_USER_RATINGS_SQL = """
SELECT user_id, list_sort(list(rating)) AS ratings FROM play_log
WHERE user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY user_id
"""
