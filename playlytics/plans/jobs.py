"""End-to-end batch jobs over a raw play export.

Each job takes the location of the export and returns its result lazily. The
export is either a Parquet table of lines ``(file_name, line_no, landed_at,
value)`` (``source_format="parquet"``, the default) or the landed text files
themselves (``source_format="text"``), read with exact line numbers. The jobs
whose parsing rules reject headers or padded values fail as a whole on dirty
exports, by design: they are the strict loaders.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import clustering, ingest, popularity, ratings, recommend
from playlytics.sources.files import scan_landed_lines

log = logging.getLogger(__name__)

PARQUET, TEXT = "parquet", "text"


def export_lines(spark: SparkSession, path: str, source_format: str = PARQUET) -> DataFrame:
    """The export's lines ``(file_name, line_no, landed_at, value)``."""
    if source_format == TEXT:
        return scan_landed_lines(spark, path)
    if source_format == PARQUET:
        return spark.read.parquet(path)
    raise ValueError(f"unknown export format {source_format!r}; use 'parquet' or 'text'")


def load_play_tuples_job(spark: SparkSession, lines_path: str,
                         source_format: str = PARQUET) -> DataFrame:
    """Drop every line equal to the first file's header, then parse under the
    tuple rules (trimmed fields, integer rating only with exactly three fields)."""
    lines = export_lines(spark, lines_path, source_format)
    return ingest.parse_plays_trimmed(ingest.drop_header_lines(lines))


def load_play_table_job(spark: SparkSession, lines_path: str,
                        source_format: str = PARQUET) -> DataFrame:
    """Parse every line under the table rules, with no header handling."""
    return ingest.parse_plays_table(export_lines(spark, lines_path, source_format))


def top_rating_user_job(spark: SparkSession, lines_path: str,
                        source_format: str = PARQUET) -> DataFrame:
    """Parse every line under the tuple rules, then find the listener with the
    highest average among those with at least ten ratings."""
    plays = ingest.parse_plays_trimmed(export_lines(spark, lines_path, source_format))
    return ratings.top_rating_user(plays)


def top_rating_user_by_text_id_job(spark: SparkSession, lines_path: str,
                                   source_format: str = PARQUET) -> DataFrame:
    """Read (text user id, double rating) pairs after dropping header-prefixed
    and short lines, then find the top-averaging listener with ties to the
    smallest id as text."""
    pairs = ingest.parse_user_ratings(export_lines(spark, lines_path, source_format))
    return ratings.top_rating_user_lexicographic(pairs)


def most_played_songs_job(spark: SparkSession, lines_path: str,
                          source_format: str = PARQUET) -> DataFrame:
    """Parse every line strictly, then list every song tied at the highest
    play count."""
    plays = ingest.parse_plays_strict(export_lines(spark, lines_path, source_format))
    return popularity.most_played_songs(plays)


def rating_clusters_job(spark: SparkSession, lines_path: str, k: int = 3,
                        source_format: str = PARQUET) -> DataFrame:
    """Read every line as headerless CSV, take the rating (missing or NaN as
    0.0) of each play, fit ``k`` clusters and report each cluster's centre,
    size and the overall silhouette."""
    plays = ingest.scan_plays_permissive(export_lines(spark, lines_path, source_format))
    return clustering.cluster_report(spark, clustering.rating_points(plays), k)


def training_ratings_from_export(spark: SparkSession, lines_path: str,
                                 source_format: str = PARQUET) -> DataFrame:
    """Training rows from an export read as CSV with a header per file: both
    ids and a numeric rating, as float."""
    lines = export_lines(spark, lines_path, source_format)
    return ingest.training_rows(ingest.scan_plays_drop_malformed(lines))


def song_recommendations_job(spark: SparkSession, lines_path: str, n: int = 5,
                             source_format: str = PARQUET) -> DataFrame:
    """Fit the rating factor model on an export and recommend ``n`` songs to
    every rating listener. Shows the schema of the training rows first, so a
    run's log records what the model was trained on."""
    training = training_ratings_from_export(spark, lines_path, source_format)
    training.printSchema()
    log.info("training rows:\n%s", training.schema.treeString())
    model = recommend.fit_recommender(training)
    return recommend.recommend_songs(model, n)


def ingest_export_job(spark: SparkSession, lines_path: str, out_dir: str,
                      source_format: str = PARQUET) -> tuple[DataFrame, DataFrame]:
    """Load an export into a typed play table and a quarantine of malformed
    lines, published as a new version under ``out_dir`` (a rerun replaces the
    earlier output). Returns ``(plays, quarantine)``."""
    return ingest.ingest_with_quarantine(export_lines(spark, lines_path, source_format), out_dir)
