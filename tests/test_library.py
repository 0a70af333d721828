"""Listeners' libraries against expected-result SQL, and days taken in again, late
or out of order on made-up plays."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from playlytics.operators import library
from playlytics.plans import listening
from playlytics.sources.tables import TIMED_PLAYS, read_table
from tests.compare import assert_same_rows

SCHEMA = "play_id long, user_id long, song_id long, played_at timestamp, received_at timestamp, rating double"


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 9, 1, tzinfo=timezone.utc) + timedelta(days=day, hours=hour)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_matches_a_single_run(spark, odd_dir, scratch):
    # Three weeks, with a fold in between.
    early = "received_at < '2026-09-22'"
    sql = listening.LISTENER_LIBRARY_SQL.replace("FROM timed_plays", f"FROM timed_plays WHERE {early}")
    plays = read_table(spark, odd_dir, TIMED_PLAYS).where(early)
    assert assert_same_rows(library.take_in(plays, scratch), odd_dir, sql) > 0


def test_days_again_late_and_with_copies(spark, scratch):
    # Made-up plays: the copy of play 1 arrives a day later, and play 3 long after play 4.
    plays = spark.createDataFrame([
        (1, 7, 5, at(0, 23), at(0, 23), 4.0), (1, 7, 5, at(0, 23), at(1), 4.0), (2, 7, 5, at(1), at(1), None),
        (3, 7, 5, at(0, 5), at(3), 9.0), (4, 7, 6, at(2), at(2), 3.0), (5, 7, 6, at(2), at(2), 8.0),
        (6, 7, 6, at(2, 1), at(2, 1), float("nan")), (7, 8, 6, at(2), at(2), float("inf")),
    ], SCHEMA)
    naive = lambda t: t.astimezone().replace(tzinfo=None)
    want = [(7, 5, naive(at(0, 5)), naive(at(1)), 3, 4.0), (7, 6, naive(at(2)), naive(at(2, 1)), 3, 8.0), (8, 6, naive(at(2)), naive(at(2)), 1, None)]
    assert rows(library.take_in(plays, scratch, fold_days=3)) == want
    assert rows(library.take_in(plays.where("received_at < '2026-09-03'"), scratch, fold_days=1)) == want
    for day in (3, 0, 2, 1):
        of_day = plays.where(f"cast(received_at as date) = '2026-09-0{day + 1}'")
        got = library.take_in(of_day, f"{scratch}/other")
    assert rows(got) == want
    library.fold(spark, f"{scratch}/other")
    assert rows(library.library(spark, f"{scratch}/other")) == want


def test_many_days_are_read_once(spark, scratch):
    # Made-up plays, one on each of ten days.
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    plays = spark.createDataFrame([(i, 7, 5, at(i), at(i), 4.0) for i in range(10)], SCHEMA).mapInArrow(counted, SCHEMA)
    assert [r.plays for r in library.take_in(plays, scratch, fold_days=4).collect()] == [10]
    assert read.value == 10


def test_plays_with_missing_values(spark, scratch):
    # Made-up plays: without an id, one a day counts; without a time, copies on other days count too.
    plays = spark.createDataFrame([
        (None, 1, 5, at(0), at(0), 1.0), (None, 1, 5, at(0), at(0), 1.0), (None, 1, 5, at(0), at(1), 1.0),
        (2, 2, 5, None, at(1), 2.0), (2, 2, 5, None, at(1), 2.0), (2, 2, 5, None, at(2), 2.0),
        (3, 3, 5, at(1), None, 3.0), (4, None, 5, at(1), at(1), 4.0), (4, None, 5, at(1), at(2), 4.0), (5, 5, None, at(2), at(2), None),
    ], SCHEMA)
    want = {(1, 5, 2, 1.0), (2, 5, 2, 2.0), (None, 5, 1, 4.0), (5, None, 1, None)}
    assert {(r.user_id, r.song_id, r.plays, r.rating) for r in library.take_in(plays, scratch).collect()} == want


def test_no_plays(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert library.take_in(none, scratch).count() == 0
    library.fold(spark, scratch)
    assert library.library(spark, scratch).count() == 0
