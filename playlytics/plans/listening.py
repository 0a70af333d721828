"""Jobs over plays with their time: sessions, charts, retention, song pairs,
royalties, libraries, song styles and listeners about to stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import churn, library, listening, styles
from playlytics.sources.tables import TIMED_PLAYS, read_table
from playlytics.workdir import new_run_dir


def listening_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.listening_sessions(read_table(spark, tables_dir, TIMED_PLAYS))


def weekly_song_chart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.weekly_song_chart(read_table(spark, tables_dir, TIMED_PLAYS))


def listener_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.listener_retention(read_table(spark, tables_dir, TIMED_PLAYS))


def songs_played_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.songs_played_together(read_table(spark, tables_dir, TIMED_PLAYS))


def royalty_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listening.royalty_statement(read_table(spark, tables_dir, TIMED_PLAYS))


def listener_library_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Take all received days into the library stored under ``state_dir``, by
    default a fresh one, and return it."""
    return library.take_in(read_table(spark, tables_dir, TIMED_PLAYS), state_dir or new_run_dir(spark, "listener-library"))


def song_styles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return styles.song_styles(read_table(spark, tables_dir, TIMED_PLAYS))


def listener_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.stop_probabilities(read_table(spark, tables_dir, TIMED_PLAYS))


# Expected-result SQL (DuckDB, tables as views under their names).

_PLAYS = """
SELECT play_id, any_value(user_id) AS user_id, any_value(song_id) AS song_id,
       any_value(played_at) AS played_at, any_value(rating) AS rating
FROM timed_plays GROUP BY play_id
"""

LISTENING_SESSIONS_SQL = f"""
WITH p AS (
  SELECT *, lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at, play_id) AS before FROM ({_PLAYS})
), s AS (
  SELECT *, SUM(CASE WHEN before IS NULL OR played_at > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY played_at, play_id) AS session FROM p
)
SELECT user_id, MIN(played_at) AS started_at, MAX(played_at) AS ended_at, COUNT(*) AS plays,
       COUNT(DISTINCT song_id) AS songs, COUNT(rating) AS rated_plays
FROM s GROUP BY user_id, session
"""

WEEKLY_SONG_CHART_SQL = f"""
WITH c AS (
  SELECT CAST(date_trunc('week', played_at) AS DATE) AS week_start, song_id, COUNT(*) AS plays FROM ({_PLAYS}) GROUP BY 1, 2
), r AS (
  SELECT week_start, song_id, rank() OVER (PARTITION BY week_start ORDER BY plays DESC) AS position, plays FROM c
), charted AS (SELECT * FROM r WHERE position <= 100)
SELECT a.week_start, a.song_id, a.position, a.plays, b.position AS previous_position,
       (SELECT COUNT(*) FROM charted x WHERE x.song_id = a.song_id AND x.week_start <= a.week_start) AS weeks_on_chart
FROM charted a LEFT JOIN charted b ON b.song_id = a.song_id AND b.week_start = a.week_start - 7
"""

LISTENER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', played_at) AS DATE) AS week FROM timed_plays),
u AS (SELECT user_id, MIN(week) AS cohort_week FROM w GROUP BY user_id),
c AS (SELECT cohort_week, COUNT(*) AS listeners FROM u GROUP BY cohort_week),
grid AS (
  SELECT cohort_week, listeners, unnest(range(0, (SELECT date_diff('day', cohort_week, MAX(week)) // 7 FROM w) + 1)) AS weeks_after FROM c
), a AS (
  SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS weeks_after, COUNT(*) AS active
  FROM w JOIN u USING (user_id) GROUP BY 1, 2
)
SELECT cohort_week, weeks_after, listeners, COALESCE(active, 0) AS active, COALESCE(active, 0) / listeners AS retention
FROM grid LEFT JOIN a USING (cohort_week, weeks_after)
"""

SONGS_PLAYED_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT user_id, song_id FROM timed_plays),
n AS (SELECT COUNT(DISTINCT user_id) AS total FROM timed_plays),
s AS (SELECT song_id, COUNT(*) AS known FROM p GROUP BY song_id),
pairs AS (
  SELECT a.song_id, b.song_id AS other_song_id, COUNT(*) AS listeners
  FROM p a JOIN p b ON a.user_id = b.user_id AND a.song_id <> b.song_id GROUP BY 1, 2
  HAVING 100 * COUNT(*) >= (SELECT total FROM n)
)
SELECT pairs.song_id, other_song_id, listeners, listeners / s.known AS confidence,
       listeners / s.known / (o.known / total) AS lift
FROM pairs JOIN s ON s.song_id = pairs.song_id JOIN s o ON o.song_id = other_song_id, n
"""

ROYALTY_STATEMENT_SQL = f"""
WITH p AS (SELECT CAST(date_trunc('month', played_at) AS DATE) AS month, user_id, song_id FROM ({_PLAYS})),
u AS (SELECT month, user_id, COUNT(*) AS of_user FROM p GROUP BY 1, 2),
m AS (SELECT month, SUM(of_user) AS all_plays, COUNT(*) AS all_listeners FROM u GROUP BY 1)
SELECT month, song_id, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners,
       COUNT(*) / any_value(all_plays) AS pool_share, SUM(1 / of_user) / any_value(all_listeners) AS listener_share
FROM p JOIN u USING (month, user_id) JOIN m USING (month) GROUP BY month, song_id
"""

LISTENER_LIBRARY_SQL = f"""
SELECT user_id, song_id, MIN(played_at) AS first_played_at, MAX(played_at) AS last_played_at, COUNT(*) AS plays,
       arg_max(rating, (played_at, play_id)) FILTER (WHERE isfinite(rating)) AS rating
FROM ({_PLAYS}) GROUP BY user_id, song_id
"""
