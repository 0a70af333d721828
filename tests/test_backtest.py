"""The backtest's counts and baseline against a plain version."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlytics.operators.backtest import backtest
from playlytics.plans import models

SCHEMA = "play_id long, user_id long, song_id long, played_at timestamp, rating double"


def baseline_by_hand(rows):
    plays = {r.play_id: r for r in rows}.values()
    day = datetime.fromtimestamp(max(r.at for r in plays), timezone.utc).date()
    split = datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp() - 14 * 86400
    rated = [r for r in plays if r.rating is not None and math.isfinite(r.rating)]
    train = [r for r in rated if r.at < split]
    users, songs = {r.user_id for r in train}, Counter(r.song_id for r in train)
    test = [r for r in rated if r.at >= split and r.user_id in users and r.song_id in songs]
    mean = np.mean([r.rating for r in train])
    rmse = [math.sqrt(np.mean([(r.rating - mean) ** 2 for r in part])) for part in (train, test)]
    known, fresh = defaultdict(set), defaultdict(set)
    for r in train:
        known[r.user_id].add(r.song_id)
    for r in test:
        if r.song_id not in known[r.user_id]:
            fresh[r.user_id].add(r.song_id)
    ranked = sorted(songs, key=lambda s: (-songs[s], s))
    hits = sum(bool(new & set([s for s in ranked if s not in known[u]][:5])) for u, new in fresh.items())
    return len(train), len(test), *rmse, len(fresh), hits


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_baseline_and_model(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r.recommender: tuple(r)[1:] for r in models.recommender_backtest_job(spark, tables).collect()}
    rows = spark.read.parquet(f"{tables}/timed_plays.parquet").withColumn("at", F.unix_micros("played_at") / 1e6).collect()
    assert got["baseline"] == pytest.approx(baseline_by_hand(rows))
    factors, baseline = got["factors"], got["baseline"]
    assert factors[:2] == baseline[:2] and factors[4] == baseline[4]
    assert factors[2] < baseline[2] and 0 <= factors[5] <= factors[4]


def test_nothing_to_train_or_test(spark):
    # Made-up plays: none, only recent ones, and only ones too old for a test.
    at = datetime(2026, 9, 20, 12, tzinfo=timezone.utc)
    none = spark.createDataFrame([], SCHEMA)
    recent = spark.createDataFrame([(1, 1, 1, at, 5.0)], SCHEMA)
    for plays in (none, recent):
        assert {tuple(r)[1:] for r in backtest(plays).collect()} == {(0, 0, None, None, 0, 0)}
    old = [(i, i % 3, i % 2, at - timedelta(days=20), float(i)) for i in range(6)] + [(9, 8, 8, at, None)]
    rows = {r.recommender: r for r in backtest(spark.createDataFrame(old, SCHEMA)).collect()}
    assert all((r.train_ratings, r.test_ratings, r.test_rmse, r.listeners, r.hits) == (6, 0, None, 0, 0) for r in rows.values())
