"""Rating clusters and the rating factor model.

Fixed-centre reports are checked against expected-result SQL. Fitted models have no
fixed output, so they are checked by their laws (centres are the means of
their points, training error beats the mean) and by brute force on small
hand-made rows."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlytics.operators import clustering, neighbours, recommend
from playlytics.operators.ingest import training_rows
from playlytics.plans import models
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (models.rating_features, models.RATING_FEATURES_SQL),
    (models.assign_clusters, models.ASSIGN_CLUSTERS_SQL),
    (models.cluster_sizes, models.CLUSTER_SIZES_SQL),
    (models.user_cluster_profile, models.USER_CLUSTER_PROFILE_SQL),
    (models.silhouette_score, models.SILHOUETTE_SCORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


def _plays(spark, rows):
    return spark.createDataFrame(rows, "user_id int, song_id int, rating double")


def test_fit_on_small_ratings(spark):
    # Made-up ratings in three well-separated groups, two of them missing.
    ratings = [None, None, 1, 5, 5, 6, 9, 10, 10]
    plays = _plays(spark, [(i, 1, None if r is None else float(r)) for i, r in enumerate(ratings)])
    points = clustering.rating_points(plays)
    report = clustering.cluster_report(spark, points, k=3).orderBy("cluster").collect()
    assert [r.plays for r in report] == [3, 3, 3]
    assert [round(r.center, 9) for r in report] == [round(1 / 3, 9), round(16 / 3, 9), round(29 / 3, 9)]
    assert round(report[0].silhouette, 6) == 0.963915


def test_silhouette_edge_cases(spark):
    one = clustering.rating_points(_plays(spark, [(1, 1, 2.0), (2, 1, 2.0)]))
    assert clustering.silhouette_score(one).first()[0] is None
    lone = clustering.rating_points(_plays(spark, [(1, 1, 1.0), (2, 1, 8.0), (3, 1, 9.0)]))
    # The point at 1.0 is alone (scores 0); 8 and 9: a = 1, b = 49 and 64.
    expect = (0 + (49 - 1) / 49 + (64 - 1) / 64) / 3
    assert math.isclose(clustering.silhouette_score(lone).first()[0], expect, rel_tol=1e-12)


def _check_fit_laws(rows, centres, counts_by_value, k):
    total = sum(counts_by_value.values())
    assert sum(r.plays for r in rows) == total
    assert [r.cluster for r in rows] == list(range(len(rows)))
    assert centres == sorted(centres)
    members = {i: [] for i in range(len(centres))}
    for x, w in counts_by_value.items():
        d = [(x - c) ** 2 for c in centres]
        members[d.index(min(d))].append((x, w))
    for i, c in enumerate(centres):
        w = sum(w for _, w in members[i])
        assert w == rows[i].plays
        assert abs(sum(x * w for x, w in members[i]) / w - c) <= 1e-4
    if len(counts_by_value) >= k:
        assert len(rows) == k


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_fit_rating_clusters_laws(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = models.fit_rating_clusters(spark, tables).orderBy("cluster").collect()
    _, hist = duckdb_rows(tables, "SELECT CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 "
                                  "ELSE rating END AS x, COUNT(*) FROM play_log GROUP BY 1")
    _check_fit_laws(rows, [r.center for r in rows], dict(hist), 3)


def test_k_sweep_laws(spark, tiny_dir):
    rows = {r.k: r for r in models.rating_cluster_k_sweep(spark, tiny_dir).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6]
    assert all(rows[k].clusters == k for k in rows)
    assert all(-1 <= rows[k].silhouette <= 1 for k in rows)
    assert rows[2].sse >= rows[6].sse


# Made-up ratings: three listeners sharing three songs, plus rows the model
# must skip (no rating, no song, a NaN rating).
TRAIN = [(1, 10, 5.0), (1, 11, 4.0), (2, 10, 5.0), (2, 12, 1.0), (3, 10, 1.0), (3, 11, 2.0),
         (3, 12, 5.0), (4, 13, None), (5, None, 3.0), (6, 14, float("nan"))]


@pytest.fixture(scope="module")
def small_model(spark):
    training = training_rows(_plays(spark, TRAIN)).cache()
    return recommend.fit_recommender(training), training


def _factors(model):
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    songs = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    return users, songs


def test_recommend_songs_matches_factor_products(small_model):
    model, _ = small_model
    users, songs = _factors(model)
    assert set(users) == {1, 2, 3} and set(songs) == {10, 11, 12}
    for row in recommend.recommend_songs(model, 5).collect():
        recs = [(r.song_id, r.rating) for r in row.recommendations]
        assert len(recs) == 3 and len({s for s, _ in recs}) == 3
        scores = [s for _, s in recs]
        assert scores == sorted(scores, reverse=True)
        for song, score in recs:
            assert math.isclose(score, float(users[row.user_id] @ songs[song]), rel_tol=1e-4, abs_tol=1e-4)


def test_recommend_unrated_songs_brute_force(small_model):
    model, training = small_model
    got = sorted((r.user_id, r.rank, r.song_id) for r in recommend.recommend_unrated_songs(model, training, 5).collect())
    assert got == [(1, 1, 12), (2, 1, 11)]


def test_scores_of_rated_pairs(spark, small_model):
    model, training = small_model
    users, songs = _factors(model)
    # One pair is rated a second time, so its mean lies between the two ratings.
    again = spark.createDataFrame([(1, 10, 2.0)], "user_id int, song_id int, rating float")
    got = {(r.user_id, r.song_id): (r.mean_rating, r.prediction)
           for r in recommend.score_rated_pairs(model, training.unionByName(again)).collect()}
    assert {k: mean for k, (mean, _) in got.items()} == {(u, s): 3.5 if (u, s) == (1, 10) else r for u, s, r in TRAIN[:7]}
    assert all(math.isclose(p, float(users[u] @ songs[s]), rel_tol=1e-4, abs_tol=1e-4) for (u, s), (_, p) in got.items())


def test_scores_of_rated_pairs_are_the_models(spark):
    """Into however many groups they are dealt, no pair is lost or scored differently."""
    # Made-up ratings, some of them repeated; the model does not know every listener.
    rows = [(u, s, float(1 + u * s % 7)) for u in range(1, 31) for s in range(1, 41) if (u + s) % 3] + [(1, 1, 5.0)] * 40
    training = spark.createDataFrame(rows, "user_id INT, song_id INT, rating FLOAT").cache()
    model = recommend.fit_recommender(training.where("user_id % 7 <> 0"), max_iter=1)
    want = {(r.user_id, r.song_id): r.prediction for r in model.transform(training).collect()}
    for groups in (1, 3, None):
        scored = recommend.score_rated_pairs(model, training, groups).collect()
        got = {(r.user_id, r.song_id): r.prediction for r in scored}
        assert len(scored) == len(got) and set(got) == set(want)
        assert all(math.isclose(got[pair], score, rel_tol=1e-5, abs_tol=1e-5) for pair, score in want.items())


def test_rated_pairs_are_shuffled_once_and_without_factors(small_model, capsys):
    model, training = small_model
    recommend.score_rated_pairs(model, training).explain()
    plan = capsys.readouterr().out
    # One shuffle each for the ratings, the listeners' factors and the songs' factors.
    assert len(re.findall(r"\bExchange\b", plan)) == 3


@pytest.mark.parametrize("ratings, groups", [(0, 4), (48_000_000, 4), (48_000_001, 5), (300_000_000, 10)])
def test_pairs_are_dealt_into_more_groups_only_when_they_would_get_too_large(ratings, groups):
    assert recommend.pair_groups(ratings) == groups


def test_factor_table_and_training_error(spark, tiny_dir):
    factors = models.fit_recommender(spark, tiny_dir)
    counts = {(r.side, r.id): r.c for r in factors.groupBy("side", "id").count().withColumnRenamed("count", "c").collect()}
    assert set(counts.values()) == {10}
    _, [(users, songs)] = duckdb_rows(
        tiny_dir, "SELECT COUNT(DISTINCT user_id), COUNT(DISTINCT song_id) FROM play_log WHERE "
                  "user_id IS NOT NULL AND song_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)")
    assert sum(1 for s, _ in counts if s == "user") == users
    assert sum(1 for s, _ in counts if s == "song") == songs
    err = models.recommender_training_error(spark, tiny_dir).first()
    assert err.rmse < err.baseline_rmse


def test_recommend_unrated_brute_force_on_tables(spark, odd_dir):
    training = training_rows(models.play_log(spark, odd_dir)).cache()
    model = recommend.fit_recommender(training)
    users, songs = _factors(model)
    rated = {}
    for r in training.select("user_id", "song_id").distinct().collect():
        rated.setdefault(r.user_id, set()).add(r.song_id)
    got = {}
    for r in recommend.recommend_unrated_songs(model, training, 5).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.song_id, r.score))
    song_ids = np.array(sorted(songs))
    mat = np.stack([songs[s] for s in song_ids])
    checked = 0
    for user, vec in users.items():
        scores = mat @ vec
        cand = [(float(sc), int(s)) for s, sc in zip(song_ids, scores) if int(s) not in rated[user]]
        mine = sorted(got.get(user, []))
        assert len(mine) == min(5, len(cand))
        if not cand:
            continue
        assert [rk for rk, _, _ in mine] == list(range(1, len(mine) + 1))
        last = mine[-1][2]
        best_left = max((sc for sc, s in cand if s not in {m[1] for m in mine}), default=-math.inf)
        assert best_left <= last + 1e-4
        assert all(s not in rated[user] for _, s, _ in mine)
        checked += 1
    assert checked > 100


def test_knn_recommendations_brute_force(spark, odd_dir):
    training = training_rows(models.play_log(spark, odd_dir)).cache()
    model = recommend.fit_recommender(training)
    groups = neighbours.taste_neighbourhoods(model).cache()
    got = {}
    for r in neighbours.knn_song_recommendations(model, training, 5, groups).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.song_id, r.score))
    hood = {r.user_id: r.neighbourhood for r in groups.collect()}
    rows = [(r.user_id, r.song_id, float(r.rating)) for r in training.collect()]
    scores = {}
    rated = {}
    for u, s, x in rows:
        key = (hood[u], s)
        scores[key] = scores.get(key, 0.0) + x
        rated.setdefault(u, set()).add(s)
    by_hood = {}
    for (h, s), sc in scores.items():
        by_hood.setdefault(h, []).append((-sc, s))
    assert len({h for h in hood.values()}) > 1
    for user, h in hood.items():
        expect = [s for _, s in sorted(by_hood[h]) if s not in rated[user]][:5]
        mine = [s for _, s, _ in sorted(got.get(user, []))]
        assert mine == expect, (user, mine, expect)


def test_knn_with_repeated_ratings(spark):
    """Listeners with very different numbers of songs and with repeated ratings, in one
    and in several neighbourhoods, get the best songs that they have not rated."""
    rows = [(u, s, float(1 + (u * s) % 7)) for u in range(1, 13) for s in range(1, 4 * u) if (u + s) % 3] + [(1, 1, 5.0)] * 40
    training = spark.createDataFrame(rows, "user_id INT, song_id INT, rating FLOAT")
    for k in (1, 4):
        groups = spark.createDataFrame([(u, u % k) for u in range(1, 13)], "user_id INT, neighbourhood INT")
        got = sorted(tuple(r) for r in neighbours.knn_song_recommendations(None, training, 5, groups).collect())
        want = []
        for u in range(1, 13):
            scores = {}
            for v, s, rating in rows:
                if v % k == u % k:
                    scores[s] = scores.get(s, 0.0) + rating
            left = sorted((-score, s) for s, score in scores.items() if (u, s) not in {(v, t) for v, t, _ in rows})
            want += [(u, i, s, -score) for i, (score, s) in enumerate(left[:5], 1)]
        assert got == want


def test_knn_limits_candidates_before_they_are_shuffled(spark, small_model, capsys):
    model, training = small_model
    neighbours.knn_song_recommendations(model, training, 5).explain()
    plan = capsys.readouterr().out
    assert re.search(r"WindowGroupLimit \[user_id#\d+\], .*, 5, Partial", plan)
    # Listeners' songs are shuffled once to be ranked, not by listener and song first.
    assert not re.search(r"hashpartitioning\(user_id#\d+, _w", plan)


@pytest.mark.parametrize("ratings, blocks", [(0, 10), (48_000_000, 10), (300_000_000, 10), (300_000_001, 11), (3_000_000_000, 100)])
def test_blocks_grow_only_when_they_would_get_too_large(ratings, blocks):
    """Every block more adds to what each iteration shuffles."""
    assert recommend.factor_blocks(ratings) == blocks


def test_rating_vectors_fill_missing(spark):
    plays = _plays(spark, [(1, 10, None), (2, 11, float("nan")), (3, 12, 4.5)])
    got = sorted((r.user_id, r.features.toArray().tolist()) for r in clustering.rating_vectors(plays).collect())
    assert got == [(1, [0.0]), (2, [0.0]), (3, [4.5])]


def test_held_out_ratings_beat_the_mean(spark, odd_dir):
    from pyspark.sql import functions as F

    rows = training_rows(models.play_log(spark, odd_dir)).withColumn(
        "fold", F.pmod(F.xxhash64("user_id", "song_id"), F.lit(10))
    )
    train = rows.where("fold <> 0").drop("fold").cache()
    held_out = rows.where("fold = 0").drop("fold")
    model = recommend.fit_recommender(train)
    mean = train.agg(F.avg("rating")).first()[0]
    err = model.transform(held_out).agg(
        F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert err.n > 1000
    assert err.rmse < 0.9 * err.baseline


def test_knn_finds_held_out_songs_like_popularity_does(spark, odd_dir):
    from pyspark.sql import functions as F


    rows = training_rows(models.play_log(spark, odd_dir)).withColumn(
        "fold", F.pmod(F.xxhash64("user_id", "song_id"), F.lit(10))
    )
    train = rows.where("fold <> 0").drop("fold").cache()
    held = {(r.user_id, r.song_id) for r in rows.where("fold = 0").collect()}
    model = recommend.fit_recommender(train)
    recs = neighbours.knn_song_recommendations(model, train, 5).collect()
    knn_hits = sum((r.user_id, r.song_id) in held for r in recs)
    # Baseline: each listener's five most-rated songs they have not rated.
    counts, rated = {}, {}
    for r in train.select("user_id", "song_id").collect():
        counts[r.song_id] = counts.get(r.song_id, 0) + 1
        rated.setdefault(r.user_id, set()).add(r.song_id)
    popular = sorted(counts, key=lambda s: (-counts[s], s))
    pop_hits = 0
    for user, seen in rated.items():
        top = [s for s in popular[:len(seen) + 5] if s not in seen][:5]
        pop_hits += sum((user, s) in held for s in top)
    assert knn_hits >= 0.5 * pop_hits > 0
