"""Approximate queries checked against exact counts within their error bounds."""

from __future__ import annotations

import math

import pytest

from playlytics.plans import sketches
from playlytics.plans import text as text_plans
from tests.compare import duckdb_rows


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def _within(est, exact, rel):
    return abs(est - exact) <= rel * exact + 1e-9


def _per_key_check(got, exact):
    assert set(got) == set(exact)
    close = sum(1 for k in exact if _within(got[k], exact[k], 0.05))
    assert close >= 0.95 * len(exact)
    assert all(_within(got[k], exact[k], 0.20) for k in exact)


def test_listeners_per_song(spark, tables):
    got = {r.song_id: r.listeners for r in sketches.approx_distinct_listeners_per_song(spark, tables).collect()}
    _, rows = duckdb_rows(tables, sketches.EXACT_LISTENERS_PER_SONG_SQL)
    _per_key_check(got, dict(rows))


def test_songs_per_user(spark, tables):
    got = {r.user_id: r.songs for r in sketches.approx_distinct_songs_per_user(spark, tables).collect()}
    _, rows = duckdb_rows(tables, sketches.EXACT_SONGS_PER_USER_SQL)
    _per_key_check(got, dict(rows))


def test_distinct_users(spark, tables):
    got = sketches.approx_distinct_users(spark, tables).first()
    _, [(users, songs, plays)] = duckdb_rows(tables, sketches.EXACT_DISTINCT_USERS_SQL)
    assert _within(got.users, users, 0.02) and _within(got.songs, songs, 0.02)
    assert got.plays == plays


def test_distinct_words(spark, tables):
    got = sketches.approx_distinct_words(spark, tables).first()
    _, rows = duckdb_rows(tables, text_plans.WORD_COUNT_SQL)
    assert got.tokens == sum(c for _, c in rows)
    assert _within(got.distinct_words, len(rows), 0.02)


def test_heavy_hitters(spark, tables):
    got = {r.song_id: r.est_plays for r in sketches.approx_heavy_hitter_songs(spark, tables).collect()}
    _, rows = duckdb_rows(tables, sketches.HEAVY_HITTER_SONG_COUNTS_SQL)
    n = sum(p for _, p, _ in rows)
    counts = {s: p for s, p, _ in rows}
    must = {s for s, p in counts.items() if p >= 0.001 * n}
    never = {s for s, p in counts.items() if p < 0.0009 * n}
    assert must <= set(got) and not (never & set(got))
    assert all(abs(got[s] - counts[s]) <= 0.0001 * n for s in got)


def test_median_rating(spark, tables):
    got = {r.user_id: (r.median_rating, r.rating_count)
           for r in sketches.approx_median_rating_per_user(spark, tables).collect()}
    _, rows = duckdb_rows(tables, sketches.SORTED_USER_RATINGS_SQL)
    assert set(got) == {u for u, _ in rows}
    for user, ratings in rows:
        n = len(ratings)
        median, count = got[user]
        assert count == n
        target, slack = math.ceil(n / 2), math.ceil(0.01 * n)
        allowed = {ratings[r - 1] for r in range(max(1, target - slack), min(n, target + slack) + 1)}
        assert median in allowed, (user, median, target, n)

