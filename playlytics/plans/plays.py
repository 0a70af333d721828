"""Jobs over the typed play log: ratings, popularity and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import popularity, ratings
from playlytics.sources.tables import play_log


def rated_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.rated_plays(play_log(spark, tables_dir))


def fill_missing_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.fill_missing_ratings(play_log(spark, tables_dir))


def training_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.training_ratings(play_log(spark, tables_dir))


def user_rating_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.user_rating_totals(play_log(spark, tables_dir))


def active_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.active_raters(play_log(spark, tables_dir))


def user_average_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.user_average_ratings(play_log(spark, tables_dir))


def top_rating_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.top_rating_user(play_log(spark, tables_dir))


def top_rating_user_lexicographic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.top_rating_user_lexicographic(play_log(spark, tables_dir))


def top_rating_users_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.top_rating_users_leaderboard(play_log(spark, tables_dir))


def song_average_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.song_average_ratings(play_log(spark, tables_dir))


def song_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity.song_play_counts(play_log(spark, tables_dir))


def max_play_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity.max_play_count(play_log(spark, tables_dir))


def most_played_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity.most_played_songs(play_log(spark, tables_dir))


def most_played_songs_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity.most_played_songs_per_user(play_log(spark, tables_dir))


def repeated_play_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity.repeated_play_pairs(play_log(spark, tables_dir))


def play_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity.play_log_summary(play_log(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity.rating_histogram(play_log(spark, tables_dir))


def preview_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity.preview_plays(play_log(spark, tables_dir))


def listener_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return popularity.listener_activity_profile(play_log(spark, tables_dir))


# Expected-result SQL (DuckDB, tables as views under their names).

RATED_PLAYS_SQL = """
SELECT user_id, song_id, rating FROM play_log WHERE rating IS NOT NULL
"""

FILL_MISSING_RATINGS_SQL = """
SELECT user_id, song_id,
       CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating END AS rating
FROM play_log
"""

TRAINING_RATINGS_SQL = """
SELECT user_id, song_id, CAST(rating AS FLOAT) AS rating FROM play_log WHERE rating IS NOT NULL
"""

USER_RATING_TOTALS_SQL = """
SELECT user_id, SUM(rating) AS rating_sum, COUNT(rating) AS rating_count
FROM play_log WHERE user_id IS NOT NULL AND rating IS NOT NULL GROUP BY user_id
"""

ACTIVE_RATERS_SQL = f"""
SELECT * FROM ({USER_RATING_TOTALS_SQL}) WHERE rating_count >= 10
"""

USER_AVERAGE_RATINGS_SQL = f"""
SELECT user_id, rating_sum / rating_count AS avg_rating FROM ({ACTIVE_RATERS_SQL})
"""

TOP_RATING_USER_SQL = f"""
SELECT user_id, avg_rating FROM ({USER_AVERAGE_RATINGS_SQL})
ORDER BY avg_rating DESC, user_id ASC LIMIT 1
"""

TOP_RATING_USER_LEXICOGRAPHIC_SQL = f"""
SELECT CAST(user_id AS VARCHAR) AS user_id, avg_rating FROM ({USER_AVERAGE_RATINGS_SQL})
ORDER BY avg_rating DESC, CAST(user_id AS VARCHAR) ASC LIMIT 1
"""

TOP_RATING_USERS_LEADERBOARD_SQL = f"""
SELECT user_id, avg_rating, rating_count, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT user_id, rating_sum / rating_count AS avg_rating, rating_count,
         RANK() OVER (ORDER BY rating_sum / rating_count DESC) AS rnk
  FROM ({ACTIVE_RATERS_SQL})
) WHERE rnk <= 10
"""

SONG_AVERAGE_RATINGS_SQL = """
SELECT song_id, SUM(rating) / COUNT(rating) AS avg_rating, COUNT(rating) AS rating_count
FROM play_log WHERE song_id IS NOT NULL AND rating IS NOT NULL
GROUP BY song_id HAVING COUNT(rating) >= 10
"""

SONG_PLAY_COUNTS_SQL = """
SELECT song_id, COUNT(*) AS play_count FROM play_log WHERE song_id IS NOT NULL GROUP BY song_id
"""

MAX_PLAY_COUNT_SQL = f"""
SELECT MAX(play_count) AS max_play_count FROM ({SONG_PLAY_COUNTS_SQL})
"""

MOST_PLAYED_SONGS_SQL = f"""
SELECT song_id, play_count FROM ({SONG_PLAY_COUNTS_SQL})
WHERE play_count = ({MAX_PLAY_COUNT_SQL})
"""

MOST_PLAYED_SONGS_PER_USER_SQL = """
SELECT user_id, song_id, play_count FROM (
  SELECT user_id, song_id, COUNT(*) AS play_count,
         MAX(COUNT(*)) OVER (PARTITION BY user_id) AS top
  FROM play_log WHERE user_id IS NOT NULL AND song_id IS NOT NULL
  GROUP BY user_id, song_id
) WHERE play_count = top
"""

REPEATED_PLAY_PAIRS_SQL = """
SELECT user_id, song_id, COUNT(*) AS plays, COUNT(rating) AS rated_plays,
       COUNT(DISTINCT rating) AS distinct_ratings
FROM play_log WHERE user_id IS NOT NULL AND song_id IS NOT NULL
GROUP BY user_id, song_id HAVING COUNT(*) >= 2
"""

PLAY_LOG_SUMMARY_SQL = f"""
SELECT COUNT(*) AS plays, COUNT(rating) AS rated_plays,
       COUNT(*) FILTER (WHERE isnan(rating)) AS nan_ratings,
       COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT song_id) AS songs,
       (SELECT COUNT(*) FROM ({ACTIVE_RATERS_SQL})) AS raters_10,
       MIN(rating) FILTER (WHERE NOT isnan(rating)) AS min_rating,
       MAX(rating) FILTER (WHERE NOT isnan(rating)) AS max_rating
FROM play_log
"""

RATING_HISTOGRAM_SQL = """
SELECT rating, COUNT(*) AS plays FROM play_log GROUP BY rating
"""

PREVIEW_PLAYS_SQL = """
SELECT user_id, song_id, rating FROM play_log
ORDER BY user_id ASC NULLS FIRST, song_id ASC NULLS FIRST, rating ASC NULLS FIRST LIMIT 20
"""

LISTENER_ACTIVITY_PROFILE_SQL = """
WITH p AS (
  SELECT user_id, song_id, COUNT(*) AS n, COUNT(rating) AS rated
  FROM play_log WHERE user_id IS NOT NULL GROUP BY user_id, song_id
), fav AS (
  SELECT user_id, song_id, n,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY n DESC, song_id ASC) AS r
  FROM p WHERE song_id IS NOT NULL
)
SELECT p.user_id, SUM(p.n) AS plays, COUNT(p.song_id) AS songs, SUM(p.rated) AS rated_plays,
       MAX(f.song_id) AS favourite_song, MAX(f.n) AS favourite_plays,
       SUM(p.n) / (SELECT COUNT(*) FROM play_log WHERE user_id IS NOT NULL) AS play_share
FROM p LEFT JOIN fav f ON f.user_id = p.user_id AND f.r = 1
GROUP BY p.user_id
"""
