"""Jobs that cluster plays by rating and recommend songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import backtest, clustering, neighbours, recommend
from playlytics.operators.ingest import training_rows
from playlytics.plans import jobs
from playlytics.sources.tables import PLAY_LOG_LINES, TIMED_PLAYS, play_log, read_table, table_path


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.rating_points(play_log(spark, tables_dir))


def rating_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.rating_features(play_log(spark, tables_dir))


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.assign_clusters(_points(spark, tables_dir))


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.cluster_sizes(_points(spark, tables_dir))


def user_cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.user_cluster_profile(_points(spark, tables_dir))


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.silhouette_score(_points(spark, tables_dir))


def fit_rating_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.fit_rating_clusters(_points(spark, tables_dir))


def rating_cluster_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.k_sweep(spark, _points(spark, tables_dir))


def rating_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.rating_clusters_job(spark, table_path(tables_dir, PLAY_LOG_LINES))


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_rows(play_log(spark, tables_dir))


def fit_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.factor_table(recommend.fit_recommender(_training(spark, tables_dir)))


def recommend_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.recommend_songs(recommend.fit_recommender(_training(spark, tables_dir)))


def recommend_unrated_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    training = _training(spark, tables_dir)
    return recommend.recommend_unrated_songs(recommend.fit_recommender(training), training)


def score_rated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    training = _training(spark, tables_dir)
    return recommend.score_rated_pairs(recommend.fit_recommender(training), training)


def recommender_training_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    training = _training(spark, tables_dir)
    return recommend.training_error(recommend.fit_recommender(training), training)


def knn_song_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    training = _training(spark, tables_dir)
    model = recommend.fit_recommender(training)
    return neighbours.knn_song_recommendations(model, training)


def recommender_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.backtest(read_table(spark, tables_dir, TIMED_PLAYS))


def song_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.song_recommendations_job(spark, table_path(tables_dir, PLAY_LOG_LINES))


# Expected-result SQL (DuckDB, tables as views under their names).

_POINTS = """
SELECT user_id, CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating END AS rating
FROM play_log
"""

_ASSIGNED = f"""
SELECT user_id, rating,
       CAST(CASE WHEN (rating - 1.0) * (rating - 1.0) <= (rating - 4.5) * (rating - 4.5)
                  AND (rating - 1.0) * (rating - 1.0) <= (rating - 8.5) * (rating - 8.5) THEN 0
                 WHEN (rating - 4.5) * (rating - 4.5) <= (rating - 8.5) * (rating - 8.5) THEN 1
                 ELSE 2 END AS INTEGER) AS cluster
FROM ({_POINTS})
"""

RATING_FEATURES_SQL = f"""
SELECT user_id, [rating] AS features FROM ({_POINTS})
"""

ASSIGN_CLUSTERS_SQL = _ASSIGNED

CLUSTER_SIZES_SQL = f"""
SELECT cluster, CAST(CASE cluster WHEN 0 THEN 1.0 WHEN 1 THEN 4.5 ELSE 8.5 END AS DOUBLE) AS center,
       COUNT(*) AS plays, MIN(rating) AS min_rating, MAX(rating) AS max_rating
FROM ({_ASSIGNED}) GROUP BY cluster
"""

USER_CLUSTER_PROFILE_SQL = f"""
SELECT user_id, cluster, COUNT(*) AS plays FROM ({_ASSIGNED})
WHERE user_id IS NOT NULL GROUP BY user_id, cluster
"""

# Silhouette by brute force over pairs of distinct values, weighted by counts.
SILHOUETTE_SCORE_SQL = f"""
WITH h AS (SELECT rating AS x, cluster AS k, COUNT(*) AS w FROM ({_ASSIGNED}) GROUP BY 1, 2),
d AS (
  SELECT p.x, p.k, p.w, q.k AS other,
         SUM(q.w * (p.x - q.x) * (p.x - q.x)) AS s, SUM(q.w) AS n
  FROM h p, h q GROUP BY p.x, p.k, p.w, q.k
),
ab AS (
  SELECT x, w, MAX(CASE WHEN k = other THEN n END) AS own_n,
         MAX(CASE WHEN k = other THEN s / NULLIF(n - 1, 0) END) AS a,
         MIN(CASE WHEN k <> other THEN s / n END) AS b
  FROM d GROUP BY x, w
)
SELECT CASE WHEN (SELECT COUNT(DISTINCT k) FROM h) < 2 THEN NULL ELSE
       SUM(w * CASE WHEN own_n <= 1 OR GREATEST(a, b) = 0 THEN 0.0
                    ELSE (b - a) / GREATEST(a, b) END) / SUM(w) END AS silhouette
FROM ab
"""
