"""Sessions, weekly charts, retention and song pairs against expected-result SQL,
and the rules at their edges on made-up plays."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from playlytics.operators import listening as ops
from playlytics.plans import listening
from tests.compare import assert_same_rows

CASES = [
    (listening.listening_sessions_job, listening.LISTENING_SESSIONS_SQL),
    (listening.weekly_song_chart_job, listening.WEEKLY_SONG_CHART_SQL),
    (listening.listener_retention_job, listening.LISTENER_RETENTION_SQL),
    (listening.songs_played_together_job, listening.SONGS_PLAYED_TOGETHER_SQL),
    (listening.royalty_statement_job, listening.ROYALTY_STATEMENT_SQL),
]
SCHEMA = "play_id long, user_id long, song_id long, played_at timestamp, rating double"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, tables), tables, sql) > 0


def test_half_an_hour_does_not_split_a_session(spark):
    # Made-up plays across midnight, from a Sunday to a Monday, one stored twice.
    start = datetime(2026, 9, 6, 23, 40, tzinfo=timezone.utc)
    after = [timedelta(0), timedelta(minutes=30), timedelta(minutes=60), timedelta(minutes=90, microseconds=1)]
    plays = spark.createDataFrame([(i, 1, 5, start + d, None) for i, d in enumerate([*after])] + [(0, 1, 5, start, None)], SCHEMA)
    assert sorted((r.plays, r.songs, r.rated_plays) for r in ops.listening_sessions(plays).collect()) == [(1, 1, 0), (3, 1, 0)]
    weeks = sorted((str(r.week_start), r.plays, r.previous_position, r.weeks_on_chart) for r in ops.weekly_song_chart(plays).collect())
    assert weeks == [("2026-08-31", 1, None, 1), ("2026-09-07", 3, 1, 2)]


def test_sessions_with_missing_values_and_other_pauses(spark):
    # Made-up plays, some before 1970, without a listener, a time or a song, and one stored three times.
    at = lambda minutes: datetime(1969, 12, 31, 23, 50, tzinfo=timezone.utc) + timedelta(minutes=minutes)
    plays = spark.createDataFrame([
        (1, 1, 5, at(0), 2.0), (1, 1, 5, at(0), 2.0), (1, 1, 5, at(0), 2.0), (2, 1, None, at(9), float("nan")), (3, 1, 6, at(20), None),
        (4, 1, 5, at(51), 1.0), (5, None, 5, at(1), 1.0), (6, 1, 5, None, 1.0), (None, 2, 5, at(3), None)], SCHEMA)
    found = lambda pause: sorted((r.user_id, r.plays, r.songs, r.rated_plays) for r in ops.listening_sessions(plays, pause).collect())
    assert found(30) == [(1, 1, 1, 1), (1, 3, 2, 2), (2, 1, 1, 0)]
    assert found(31) == [(1, 4, 2, 3), (2, 1, 1, 0)]
    assert found(10) == [(1, 1, 1, 0), (1, 1, 1, 1), (1, 2, 1, 2), (2, 1, 1, 0)]
    assert found(0) == [(1, 1, 0, 1), (1, 1, 1, 0), (1, 1, 1, 1), (1, 1, 1, 1), (2, 1, 1, 0)]


def test_sessions_look_for_copies_once(spark, tiny_dir):
    plan = listening.listening_sessions_job(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning(play_id" in line for line in plan.splitlines()) == 1


def test_pairs_need_a_share_of_all_listeners(spark, monkeypatch):
    # Made-up plays: 500 listeners of one song, five of whom share two other ones, and four another one.
    at = datetime(2026, 9, 7, tzinfo=timezone.utc)
    played = [(u, 1) for u in range(500)] + [(u, s) for u in range(5) for s in (8, 9, 10) if (u, s) != (0, 10)]
    plays = spark.createDataFrame([(i, u, s, at, None) for i, (u, s) in enumerate(played)], SCHEMA)
    want = {(1, 8, 5, 1.0), (1, 9, 5, 1.0), (8, 1, 5, 1.0), (9, 1, 5, 1.0), (8, 9, 5, 100.0), (9, 8, 5, 100.0)}
    for block in (ops.PAIR_BLOCK, 1):
        monkeypatch.setattr(ops, "PAIR_BLOCK", block)
        assert {(r.song_id, r.other_song_id, r.listeners, r.lift) for r in ops.songs_played_together(plays).collect()} == want


def test_no_plays(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (ops.listening_sessions, ops.weekly_song_chart, ops.listener_retention, ops.songs_played_together, ops.royalty_statement):
        assert job(none).count() == 0
