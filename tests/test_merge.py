"""Upserting export files into totals, and publishing the quarantine load."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from playlytics.operators import ingest, merge
from playlytics.plans import lines as plans
from playlytics.sources.tables import play_log_lines
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [(plans.merge_user_rating_totals, plans.MERGE_USER_RATING_TOTALS_SQL),
     (plans.merge_song_play_counts, plans.MERGE_SONG_PLAY_COUNTS_SQL)],
    ids=["user_totals", "song_counts"],
)
def test_merge_matches_batch(spark, odd_dir, scratch, job, sql):
    assert_same_rows(job(spark, odd_dir, os.path.join(scratch, "state")), odd_dir, sql)


def test_merge_is_order_free_and_idempotent(spark, odd_dir, scratch):
    lines = play_log_lines(spark, odd_dir)
    state = os.path.join(scratch, "state")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    late, early = files[::2], files[1::2]
    # Late files first, one file on its own, then everything again (all repeats).
    merge.merge_files(spark, lines.where(F.col("file_name").isin(late)), state, merge.USER_TOTALS)
    merge.merge_files(spark, lines.where(F.col("file_name") == early[0]), state, merge.USER_TOTALS)
    merge.merge_files(spark, lines, state, merge.USER_TOTALS)
    again = merge.merge_files(spark, lines, state, merge.USER_TOTALS)
    assert_same_rows(again, odd_dir, plans.MERGE_USER_RATING_TOTALS_SQL)
    ledger = merge.merged_files(spark, state)
    assert ledger.count() == len(files) == ledger.select("file_name").distinct().count()


def test_merges_at_the_same_time_lose_nothing(spark, odd_dir, scratch):
    lines = play_log_lines(spark, odd_dir)
    state = os.path.join(scratch, "state")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    third = len(files) // 3
    # Both merges start from nothing and share a third of the files.
    parts = [lines.where(F.col("file_name").isin(some)) for some in (files[: 2 * third], files[third:])]
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda part: merge.merge_files(spark, part, state, merge.USER_TOTALS), parts))
    assert_same_rows(merge.current_totals(spark, state, merge.USER_TOTALS), odd_dir, plans.MERGE_USER_RATING_TOTALS_SQL)


def test_files_without_plays_are_recorded(spark, scratch):
    # Made-up exports: one holds a header only, one a single play.
    lines = spark.createDataFrame([("a.csv", 1, "userId,songId,rating"), ("b.csv", 1, "1,10,5")], "file_name string, line_no int, value string")
    for _ in range(2):
        got = merge.merge_files(spark, lines, scratch, merge.SONG_COUNTS)
        assert [tuple(r) for r in got.collect()] == [(10, 1)]
    assert merge.merged_files(spark, scratch).count() == 2


def test_quarantine_load_and_rerun_replaces(spark, odd_dir, scratch):
    out = os.path.join(scratch, "ingest")
    plays_df, quarantine = ingest.ingest_with_quarantine(play_log_lines(spark, odd_dir), out)
    assert_same_rows(plays_df, odd_dir, plans.INGEST_PLAYS_WITH_QUARANTINE_SQL)
    first = quarantine.count()
    plays_again, quarantine_again = ingest.ingest_with_quarantine(play_log_lines(spark, odd_dir), out)
    assert_same_rows(plays_again, odd_dir, plans.INGEST_PLAYS_WITH_QUARANTINE_SQL)
    assert quarantine_again.count() == first > 0
    statuses = plans.validate_play_lines(spark, odd_dir).groupBy("status").count()
    counts = {r.status: r["count"] for r in statuses.collect()}
    assert counts["malformed"] == first
    assert plays_again.count() == counts["valid"]
