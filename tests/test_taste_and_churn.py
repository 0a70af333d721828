"""Song styles and the chance that listeners stop, by the laws they must meet."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlytics.operators import churn, styles
from playlytics.operators.listening import utc_day
from playlytics.sources.tables import TIMED_PLAYS, read_table

SCHEMA = "play_id long, user_id long, song_id long, played_at timestamp, rating double"


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_listeners_play_songs_of_one_style(spark, request, which):
    plays = read_table(spark, request.getfixturevalue(which), TIMED_PLAYS)
    found = styles.song_styles(plays).toPandas()
    played = plays.select("user_id", "song_id").distinct().toPandas()
    known = played.groupby("song_id").size()
    assert sorted(found.song_id) == sorted(known[known >= 10].index) and found["style"].notna().all()
    played = played.merge(found, on="song_id")
    sizes = played.groupby(["user_id", "style"]).size()
    pairs = (sizes * (sizes - 1)).groupby("user_id").sum() / sizes.groupby("user_id").sum().map(lambda n: n * (n - 1) or np.nan)
    chance = (played["style"].value_counts(normalize=True) ** 2).sum()
    assert pairs.mean() > 1.5 * chance


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_chance_to_stop_beats_the_share_that_stopped(spark, request, which):
    plays = read_table(spark, request.getfixturevalue(which), TIMED_PLAYS)
    now = plays.agg(F.max(utc_day(F.col("played_at")))).first()[0] + timedelta(days=1)
    early = utc_day(F.col("played_at")) < now - timedelta(days=14)
    scores = {r.user_id: r.stop_probability for r in churn.stop_probabilities(plays.where(early)).collect()}
    went_on = {r.user_id for r in plays.where(~early).select("user_id").distinct().collect()}
    last = plays.where(early).groupBy("user_id").agg(F.max(utc_day(F.col("played_at"))).alias("day")).collect()
    latest = max(r.day for r in last)
    assert set(scores) == {r.user_id for r in last if r.day > latest - timedelta(days=14)}
    stopped = np.array([user not in went_on for user in scores], float)
    assert np.mean((np.array(list(scores.values())) - stopped) ** 2) < stopped.mean() * (1 - stopped.mean())


def test_few_plays(spark):
    # Made-up plays: one listener, then none at all.
    plays = spark.createDataFrame([(1, 5, 9, datetime(2026, 9, 7, tzinfo=timezone.utc), None)], SCHEMA)
    assert [tuple(r) for r in churn.stop_probabilities(plays).collect()] == [(5, 0.5)]
    assert styles.song_styles(plays).count() == 0
    assert churn.stop_probabilities(plays.limit(0)).count() == 0


@pytest.mark.parametrize("songs", [[9], [8, 9]])
def test_fewer_songs_than_styles(spark, songs):
    # Made-up plays: ten listeners of the same songs.
    at = datetime(2026, 9, 7, tzinfo=timezone.utc)
    plays = spark.createDataFrame([(i, i % 10, song, at, None) for song in songs for i in range(10)], SCHEMA)
    assert sorted(r.song_id for r in styles.song_styles(plays).collect()) == songs
