"""Streaming jobs: the final result equals the batch result, and stopping and
restarting from the checkpoint neither loses nor double-counts rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playlytics.plans import plays, streams
from playlytics.plans import lines as line_plans
from playlytics.plans import text as text_plans
from playlytics.sources.tables import (
    PLAY_LOG_LINES_SCHEMA,
    PLAY_LOG_SCHEMA,
    TIMED_PLAYS_SCHEMA,
    stream_folder,
)
from playlytics.streaming import queries as sq
from tests.compare import assert_same_rows

CASES = [
    (streams.stream_song_play_counts, plays.SONG_PLAY_COUNTS_SQL),
    (streams.stream_most_played_songs, plays.MOST_PLAYED_SONGS_SQL),
    (streams.stream_user_average_ratings, streams.STREAM_USER_AVERAGE_RATINGS_SQL),
    (streams.stream_top_rating_user, plays.TOP_RATING_USER_SQL),
    (streams.stream_word_count, text_plans.WORD_COUNT_SQL),
    (streams.stream_hourly_song_plays, streams.STREAM_HOURLY_SONG_PLAYS_SQL),
    (streams.stream_ingest_play_lines, line_plans.INGEST_THREE_FIELD_PLAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_batch(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def _parts(table_path: str, parts: int, order_by: str | None = None) -> list:
    """Split a table into ``parts`` pieces that land one after another."""
    table = pq.read_table(table_path)
    if order_by:
        table = table.sort_by(order_by)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _land(piece, landing: str, i: int) -> None:
    pq.write_table(piece, os.path.join(landing, f"part-{i:04d}.parquet"))


def test_restart_resumes_without_loss_or_repeat(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    os.makedirs(landing)
    pieces = _parts(os.path.join(odd_dir, "play_log.parquet"), 4)

    def run_until_caught_up():
        source = stream_folder(spark, landing, PLAY_LOG_SCHEMA, max_files_per_trigger=1)
        sq.start_user_average_ratings(source, work, trigger={"availableNow": True}).awaitTermination()

    _land(pieces[0], landing, 0)
    run_until_caught_up()
    _land(pieces[1], landing, 1)
    _land(pieces[2], landing, 2)
    run_until_caught_up()
    run_until_caught_up()
    _land(pieces[3], landing, 3)
    run_until_caught_up()
    result = sq.result_table(spark, work, sq.USER_AVERAGES_SCHEMA)
    assert_same_rows(result, odd_dir, streams.STREAM_USER_AVERAGE_RATINGS_SQL)


def test_ingest_restart_appends_each_line_once(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    os.makedirs(landing)
    pieces = _parts(os.path.join(odd_dir, "play_log_lines.parquet"), 3, "landed_at")

    def run_until_caught_up():
        source = stream_folder(spark, landing, PLAY_LOG_LINES_SCHEMA, max_files_per_trigger=1)
        sq.start_ingest_play_lines(source, work, trigger={"availableNow": True}).awaitTermination()

    for i, piece in enumerate(pieces):
        _land(piece, landing, i)
        run_until_caught_up()
        run_until_caught_up()
    plays_df = sq.ingested_plays(spark, work)
    assert_same_rows(plays_df, odd_dir, line_plans.INGEST_THREE_FIELD_PLAYS_SQL)
    quarantine = sq.quarantined_lines(spark, work)
    total = spark.read.parquet(os.path.join(odd_dir, "play_log_lines.parquet")).count()
    blank_or_header = (
        line_plans.validate_play_lines(spark, odd_dir)
        .where("status IN ('blank', 'header')").count()
    )
    assert plays_df.count() + quarantine.count() + blank_or_header == total


def test_stream_of_landed_export_files(spark, scratch):
    from playlytics.plans.streams import stream_export_files

    # Made-up export files landing one after another, with a header and dirt.
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    os.makedirs(landing)
    first = "userId,songId,rating\n1,10,5\n2,10,\nabc\n"
    second = "3,11,4.5\n\n3,11,x\n"

    def land(name, text):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write(text)

    def run():
        stream_export_files(spark, landing, work, {"availableNow": True}, 1).awaitTermination()

    land("export-a.csv", first)
    run()
    land("export-b.csv", second)
    run()
    run()
    plays_rows = sorted((os.path.basename(r.file_name), r.line_no, r.user_id, r.song_id, r.rating)
                        for r in sq.ingested_plays(spark, work).collect())
    assert plays_rows == [("export-a.csv", 2, 1, 10, 5.0), ("export-a.csv", 3, 2, 10, None),
                          ("export-b.csv", 1, 3, 11, 4.5)]
    bad = sorted((os.path.basename(r.file_name), r.line_no, r.value)
                 for r in sq.quarantined_lines(spark, work).collect())
    assert bad == [("export-a.csv", 4, "abc"), ("export-b.csv", 3, "3,11,x")]


def test_rerun_on_same_work_dir_does_not_double_count(spark, odd_dir, scratch):
    work = os.path.join(scratch, "work")
    first = {r.song_id: r.play_count for r in streams.stream_song_play_counts(spark, odd_dir, work).collect()}
    again = {r.song_id: r.play_count for r in streams.stream_song_play_counts(spark, odd_dir, work).collect()}
    assert first == again and sum(first.values()) > 0


def test_stream_reads_a_table_stored_as_a_folder(spark, odd_dir, scratch):
    tables = os.path.join(scratch, "tables")
    spark.read.parquet(os.path.join(odd_dir, "play_log.parquet")).repartition(3).write.parquet(
        os.path.join(tables, "play_log.parquet")
    )
    got = streams.stream_song_play_counts(spark, tables, os.path.join(scratch, "work"))
    assert_same_rows(got, odd_dir, plays.SONG_PLAY_COUNTS_SQL)


def test_hourly_plays_close_hours_and_keep_late_plays(spark, small_dir, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(small_dir, "timed_plays.parquet"))
    # A made-up play from the year 2031, received first. The second copy of a play may come hours later.
    early = table.slice(0, 1).to_pylist()[0] | {"play_id": -1}
    early["played_at"] = early["played_at"].replace(year=2031)
    pieces = [pa.Table.from_pylist([early], table.schema), *(table.slice(i, 2500) for i in range(0, table.num_rows, 2500))]
    held = []
    for i, piece in enumerate(pieces):
        _land(piece, landing, i)
        source = stream_folder(spark, landing, TIMED_PLAYS_SCHEMA, max_files_per_trigger=1)
        queries = sq.start_hourly_song_plays(source, work, {"availableNow": True})
        for query in queries:
            query.awaitTermination()
        progress = queries[0].lastProgress
        held.append(sum(s.numRowsTotal for s in progress.stateOperators) if progress else 0)
    result = sq.hourly_song_plays(spark, work)
    assert_same_rows(result, small_dir, streams.STREAM_HOURLY_SONG_PLAYS_SQL)
    late = sq.late_plays(spark, work, TIMED_PLAYS_SCHEMA)
    ids = {r.play_id for r in late.collect()}
    assert -1 in ids and late.count() == len(ids)
    assert result.agg({"plays": "sum"}).first()[0] + len(ids) == len(set(table["play_id"].to_pylist())) + 1
    # Closed hours and known copies are forgotten.
    assert max(held) < table.num_rows
