"""Raw export lines: header handling, the loader rule sets, validation and
the per-file report.

The dirty lines below are made up for the test; they mimic what lands in
export files (padding, quotes, words as ratings, extra fields)."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from playlytics.operators import ingest
from playlytics.plans import lines as plans
from tests.compare import assert_same_rows

CASES = [
    (plans.drop_header_lines, plans.DROP_HEADER_LINES_SQL),
    (plans.drop_header_prefix, plans.DROP_HEADER_PREFIX_SQL),
    (plans.drop_short_lines, plans.DROP_SHORT_LINES_SQL),
    (plans.validate_play_lines, plans.VALIDATE_PLAY_LINES_SQL),
    (plans.play_file_quality_report, plans.PLAY_FILE_QUALITY_REPORT_SQL),
    (plans.late_landing_report, plans.LATE_LANDING_REPORT_SQL),
    (plans.daily_play_summary, plans.DAILY_PLAY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), tables, sql)


DIRTY = [
    "userId,songId,rating",
    "1,10,5",
    "2,10",
    "3,10,",
    "4,10, ",
    " 5 , 10 , 4 ",
    "6,10,4.5",
    "7,10,3,x",
    "8,10,3,",
    "9,10,abc",
    "u10,s1,2",
    ",10,2",
    "12",
    "",
    "13,10,NaN",
    "3000000000,10,1",
    '"14","10","5"',
    "15\t10\t3",
    "   ",
    ",,",
]


def _lines(spark, values, file_name="landing/plays/2026-09-01/export-a.csv"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no int, value string")


def _by_line(df, cols):
    return {r.line_no: tuple(r[c] for c in cols) for r in df.collect()}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_drop_short_lines_rules(spark):
    kept = {r.value for r in ingest.drop_short_lines(_lines(spark, DIRTY)).collect()}
    assert kept == {
        "userId,songId,rating", "1,10,5", "4,10, ", " 5 , 10 , 4 ", "6,10,4.5", "7,10,3,x",
        "8,10,3,", "9,10,abc", "u10,s1,2", ",10,2", "13,10,NaN", "3000000000,10,1",
        '"14","10","5"',
    }


def test_drop_header_prefix_is_case_sensitive(spark):
    values = ["userId,songId,rating", "userID,songID,rating", "\ufeffuserId,songId,rating",
              "userIdentity", "  userId", ""]
    kept = [r.value for r in ingest.drop_header_prefix(_lines(spark, values)).collect()]
    assert sorted(kept) == sorted(values[1:2] + values[2:3] + values[4:])


def test_drop_header_lines_uses_first_file(spark):
    a = _lines(spark, ["1,2,3", "userId,songId,rating", "1,2,3"], "landing/b.csv")
    b = _lines(spark, ["userId,songId,rating", "4,5,6", "userId,songId,rating"], "landing/a.csv")
    kept = sorted((r.file_name, r.line_no) for r in ingest.drop_header_lines(a.union(b)).collect())
    assert kept == [("landing/a.csv", 2), ("landing/b.csv", 1), ("landing/b.csv", 3)]


def test_drop_header_lines_with_a_given_header(spark):
    df = _lines(spark, ["userId,songId,rating", "1,2,3", "userID,songID,rating"])
    kept = [r.line_no for r in ingest.drop_header_lines(df, "userID,songID,rating").collect()]
    assert sorted(kept) == [1, 2]


def test_scan_permissive(spark):
    got = _by_line(ingest.scan_plays_permissive(_lines(spark, DIRTY)), ["user_id", "song_id", "rating"])
    expect = {
        1: ("userId", "songId", None), 2: ("1", "10", 5.0), 3: ("2", "10", None),
        4: ("3", "10", None), 5: ("4", "10", None), 6: (" 5 ", " 10 ", 4.0),
        7: ("6", "10", 4.5), 8: ("7", "10", 3.0), 9: ("8", "10", 3.0), 10: ("9", "10", None),
        11: ("u10", "s1", 2.0), 12: (None, "10", 2.0), 13: ("12", None, None),
        15: ("13", "10", float("nan")), 16: ("3000000000", "10", 1.0), 17: ("14", "10", 5.0),
        18: ("15\t10\t3", None, None), 20: (None, None, None),
    }
    assert set(got) == set(expect)
    for k, v in expect.items():
        assert all(_same(x, y) for x, y in zip(got[k], v)), (k, got[k], v)


def test_scan_drop_malformed_skips_first_line_per_file(spark):
    df = _lines(spark, DIRTY).union(_lines(spark, ["", "1,2,3", "4,5,6"], "landing/other.csv"))
    got = {(r.file_name, r.line_no): (r.user_id, r.song_id, r.rating)
           for r in ingest.scan_plays_drop_malformed(df).collect()}
    a = "landing/plays/2026-09-01/export-a.csv"
    expect = {
        (a, 2): (1, 10, 5.0), (a, 4): (3, 10, None), (a, 7): (6, 10, 4.5),
        (a, 12): (None, 10, 2.0), (a, 15): (13, 10, float("nan")), (a, 17): (14, 10, 5.0),
        (a, 20): (None, None, None), ("landing/other.csv", 3): (4, 5, 6.0),
    }
    assert set(got) == set(expect)
    for k, v in expect.items():
        assert all(_same(x, y) for x, y in zip(got[k], v)), (k, got[k], v)


def test_tuple_rules_on_clean_lines(spark):
    values = ["1,10,5", "2,10", "3,10,", "4,10, ", " 5 , 10 , 4 ", "7,10,3,x", "8,10,3,", "+9,-10,0"]
    got = _by_line(ingest.parse_plays_trimmed(_lines(spark, values)), ["user_id", "song_id", "rating"])
    assert got == {
        1: (1, 10, 5), 2: (2, 10, None), 3: (3, 10, None), 4: (4, 10, None), 5: (5, 10, 4),
        6: (7, 10, None), 7: (8, 10, 3), 8: (9, -10, 0),
    }


def test_table_rules_reject_blank_rating(spark):
    ok = ["1,10,5", "2,10", "3,10,", " 5 , 10 , 4 "]
    got = _by_line(ingest.parse_plays_table(_lines(spark, ok)), ["user_id", "song_id", "rating"])
    assert got == {1: (1, 10, 5), 2: (2, 10, None), 3: (3, 10, None), 4: (5, 10, 4)}
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.parse_plays_table(_lines(spark, ["4,10, "])).collect()


@pytest.mark.parametrize(
    "value",
    ["userId,songId,rating", "6,10,4.5", "9,10,abc", "u10,s1,2", ",10,2", "12", "",
     "3000000000,10,1"],
)
def test_tuple_rules_fail_on_bad_line(spark, value):
    df = _lines(spark, ["1,10,5", value])
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.parse_plays_trimmed(df).collect()
    # Even a query that reads only one column checks every line.
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.parse_plays_trimmed(df).select("song_id").collect()


@pytest.mark.parametrize("value", [" 5 , 10 , 4 ", "1, 10,5", "1,10,5 "])
def test_strict_rules_fail_on_padding(spark, value):
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.parse_plays_strict(_lines(spark, [value])).collect()


def test_strict_rules_on_clean_lines(spark):
    got = _by_line(ingest.parse_plays_strict(_lines(spark, ["1,10,5", "2,10", "3,10,", "8,10,3,"])),
                   ["user_id", "song_id", "rating"])
    assert got == {1: (1, 10, 5), 2: (2, 10, None), 3: (3, 10, None), 4: (8, 10, 3)}


def test_user_ratings(spark):
    values = ["userId,songId,rating", "1,10,5", "3,10,", " 5 , 10 , 4 ", "6,10,4.5", "7,10,3,x",
              "8,10,3,", "u10,s1,2", ",10,2", "12", "", "13,10,NaN", "14,1,1e1", "15,1,Infinity"]
    got = _by_line(ingest.parse_user_ratings(_lines(spark, values)), ["user_id", "rating"])
    assert got[2] == ("1", 5.0)
    assert got[4] == (" 5 ", 4.0)
    assert got[9] == ("", 2.0)
    assert math.isnan(got[12][1])
    assert got[13] == ("14", 10.0) and got[14] == ("15", float("inf"))
    assert set(got) == {2, 4, 5, 6, 7, 8, 9, 12, 13, 14}
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.parse_user_ratings(_lines(spark, ["1,2,abc"])).collect()


def test_validate_statuses(spark):
    values = DIRTY + ["\ufeffuserId,songId,rating", "USER_ID,SONG_ID,RATING", '"7","8",""',
                      "1,2, 4.5 ", "1,2,4 ", "\uff11,2,3", "-1,+2,-3.5e1", "1,2,4\u00a0", '"7","8"']
    got = _by_line(ingest.validate_play_lines(_lines(spark, values)),
                   ["status", "user_id", "song_id", "rating"])
    status = {k: v[0] for k, v in got.items()}
    assert status[1] == "header" and status[21] == "header" and status[22] == "header"
    assert status[14] == "blank" and status[19] == "blank"
    valid = {k for k, s in status.items() if s == "valid"}
    assert valid == {2, 3, 4, 7, 15, 17, 23, 24, 25, 27, 29}
    assert got[3] == ("valid", 2, 10, None) and got[4] == ("valid", 3, 10, None)
    assert got[29] == ("valid", 7, 8, None)
    assert got[23] == ("valid", 7, 8, None)
    assert got[24] == ("valid", 1, 2, 4.5)
    assert got[27] == ("valid", -1, 2, -35.0)
    assert got[11] == ("malformed", None, None, None)
    assert got[28] == ("malformed", None, None, None)


def test_export_without_plays_gives_empty_tables(spark, scratch):
    # A made-up export of a header and a blank line.
    lines = spark.createDataFrame([("a.csv", 1, "userId,songId,rating"), ("a.csv", 2, " ")], "file_name string, line_no int, value string")
    plays, quarantine = ingest.ingest_with_quarantine(lines, scratch)
    assert plays.count() == quarantine.count() == 0


def test_ingest_writes_rows_without_sorting_them(spark, scratch, monkeypatch):
    # Made-up lines, plays and malformed ones in turn.
    values = [f"{i},10,5" if i % 2 else f"{i},ten,5" for i in range(100)]
    lines = spark.createDataFrame([("a.csv", i, v) for i, v in enumerate(values)], "file_name string, line_no int, value string")
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(setting)

    def parquet(self, path, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    plays, quarantine = ingest.ingest_with_quarantine(lines.coalesce(1), scratch)
    assert seen[0] >= 2 and spark.conf.get(setting) == before  # a file for each status is open
    assert {r.line_no for r in plays.collect()} == set(range(1, 100, 2))
    assert {r.line_no for r in quarantine.collect()} == set(range(0, 100, 2))


def test_line_breaks_inside_a_line_do_not_end_it(spark):
    # Made-up lines with a carriage return where a field should end.
    values = ["1\r,10,5", "1,10,5\r", "\u2028", "1,10,\r"]
    lines = spark.createDataFrame([("a.csv", i, v) for i, v in enumerate(values)], "file_name string, line_no int, value string")
    got = {r.line_no: r.status for r in ingest.validate_play_lines(lines).collect()}
    assert got[0] == got[2] == "malformed"
    assert {r.line_no for r in ingest.drop_short_lines(lines).collect()} == {0, 1, 3}
