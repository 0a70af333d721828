"""End-to-end batch jobs over an export location."""

from __future__ import annotations

import math
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playlytics.operators import clustering, ingest
from playlytics.plans import jobs, lines, models
from playlytics.plans import text as text_plans
from tests.compare import assert_same_rows


def test_word_count_job_takes_a_location(spark, tiny_dir):
    path = os.path.join(tiny_dir, "text_lines.parquet")
    assert_same_rows(text_plans.word_count_job(spark, path), tiny_dir, text_plans.WORD_COUNT_SQL)


@pytest.mark.parametrize(
    "job",
    [jobs.load_play_tuples_job, jobs.load_play_table_job, jobs.top_rating_user_job,
     jobs.top_rating_user_by_text_id_job, jobs.most_played_songs_job],
)
def test_strict_jobs_fail_on_exports_with_headers(spark, tiny_dir, job):
    path = os.path.join(tiny_dir, "play_log_lines.parquet")
    with pytest.raises((PySparkException, Py4JJavaError)):
        job(spark, path).collect()


def _clean_export(spark, scratch):
    # Made-up clean export: one header-free file of plays, ratings 1 to 10.
    # Listener 3 rates a little higher than the others, 7 on average.
    rows = []
    for i in range(60):
        user, song = i % 4 + 1, i % 7 + 10
        value = f"{user},{song},{i % 10 + 1 + (user == 3)}" if i % 5 else f"{user},{song}"
        rows.append(("landing/plays/2026-09-01/export-a.csv", i + 1, value))
    df = spark.createDataFrame(rows, "file_name string, line_no int, value string").withColumn(
        "landed_at", F.to_timestamp(F.lit("2026-09-01 10:00:00"))
    )
    path = os.path.join(scratch, "clean_lines.parquet")
    df.write.parquet(path)
    return path


def test_strict_jobs_on_a_clean_export(spark, scratch):
    path = _clean_export(spark, scratch)
    tuples = jobs.load_play_tuples_job(spark, path)
    # The first file's first line is a play, so its copies go as header lines.
    assert tuples.count() == 60 - 1
    assert jobs.load_play_table_job(spark, path).count() == 60
    counts = {r.song_id: r.play_count for r in jobs.most_played_songs_job(spark, path).collect()}
    assert counts == {10: 9, 11: 9, 12: 9, 13: 9}
    top = jobs.top_rating_user_job(spark, path).collect()
    assert [tuple(r) for r in top] == [(3, 7.0)]
    by_text = jobs.top_rating_user_by_text_id_job(spark, path).collect()
    assert [tuple(r) for r in by_text] == [("3", 7.0)]


def test_rating_clusters_job_laws(spark, tiny_dir):
    path = os.path.join(tiny_dir, "play_log_lines.parquet")
    report = jobs.rating_clusters_job(spark, path).orderBy("cluster").collect()
    plays = ingest.scan_plays_permissive(spark.read.parquet(path))
    points = clustering.rating_points(plays)
    centres = [r.center for r in report]
    assert centres == sorted(centres) and len(report) == 3
    assigned = clustering.assign_clusters(points, centres)
    stats = {r.cluster: (r.n, r.m) for r in assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m")).collect()}
    for r in report:
        assert stats[r.cluster][0] == r.plays
        assert abs(stats[r.cluster][1] - r.center) <= 1e-4
    assert sum(r.plays for r in report) == plays.count()
    sil = clustering.silhouette_score(points, centres).first()[0]
    assert all(math.isclose(r.silhouette, sil, rel_tol=1e-12) for r in report)


def test_song_recommendations_job_laws(spark, tiny_dir):
    path = os.path.join(tiny_dir, "play_log_lines.parquet")
    recs = jobs.song_recommendations_job(spark, path).collect()
    training = jobs.training_ratings_from_export(spark, path)
    users = {r.user_id for r in training.select("user_id").distinct().collect()}
    songs = training.select("song_id").distinct().count()
    assert {r.user_id for r in recs} == users
    for r in recs:
        scores = [x.rating for x in r.recommendations]
        assert len(scores) == min(5, songs) and scores == sorted(scores, reverse=True)
        assert len({x.song_id for x in r.recommendations}) == len(scores)


def test_recommender_beats_the_mean(spark, odd_dir):
    err = models.recommender_training_error(spark, odd_dir).first()
    assert err.ratings > 0 and err.rmse < err.baseline_rmse


def test_jobs_read_landed_text_files(spark, scratch):
    # Made-up landed export files, one with a header line.
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "export-a.csv"), "w", encoding="utf-8") as f:
        f.write("userId,songId,rating\n" + "".join(f"{u},{s},{r}\n" for u, s, r in
                                                   [(1, 10, 5), (1, 11, 4), (2, 10, 3)] * 4))
    with open(os.path.join(landing, "export-b.csv"), "w", encoding="utf-8") as f:
        f.write("3,12,\n3,12,2\n")
    counts = {r.song_id: r.play_count for r in
              jobs.most_played_songs_job(spark, os.path.join(landing, "export-b.csv"), "text").collect()}
    assert counts == {12: 2}
    training = jobs.training_ratings_from_export(spark, landing, "text")
    # Each file's first line is skipped as its header: the real header in a,
    # and the unrated first play in b.
    assert training.count() == 12 + 1
    with pytest.raises(ValueError):
        jobs.export_lines(spark, landing, "csv")
