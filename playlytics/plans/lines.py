"""Jobs over the raw export lines: header handling, parsing rules,
validation, quarantine, per-file quality and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import ingest, merge, ratings
from playlytics.plans import jobs
from playlytics.sources.tables import PLAY_LOG_LINES, play_log_lines, table_path
from playlytics.workdir import new_run_dir


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.drop_header_lines(play_log_lines(spark, tables_dir))


def drop_header_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.drop_header_prefix(play_log_lines(spark, tables_dir))


def drop_short_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.drop_short_lines(play_log_lines(spark, tables_dir))


def parse_plays_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_plays_strict(play_log_lines(spark, tables_dir))


def parse_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_user_ratings(play_log_lines(spark, tables_dir))


def scan_plays_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.scan_plays_permissive(play_log_lines(spark, tables_dir))


def scan_plays_drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.scan_plays_drop_malformed(play_log_lines(spark, tables_dir))


def validate_play_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.validate_play_lines(play_log_lines(spark, tables_dir))


def ingest_plays_with_quarantine(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Load the export into a typed play table and a quarantine table, both
    published under ``out_dir`` (a fresh folder in the shared checkpoint
    folder by default). Returns the typed plays."""
    out_dir = out_dir or new_run_dir(spark, "ingest")
    plays, _ = ingest.ingest_with_quarantine(play_log_lines(spark, tables_dir), out_dir)
    return plays


def play_file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.play_file_quality_report(play_log_lines(spark, tables_dir))


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.late_landing_report(play_log_lines(spark, tables_dir))


def daily_play_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.daily_play_summary(play_log_lines(spark, tables_dir))


def merge_user_rating_totals(spark: SparkSession, tables_dir: str,
                             state_dir: str | None = None) -> DataFrame:
    """Merge the landed export files into per-listener totals, each file once;
    returns the totals after the merge."""
    state_dir = state_dir or new_run_dir(spark, "merge-user-totals")
    return merge.merge_files(spark, play_log_lines(spark, tables_dir), state_dir, merge.USER_TOTALS)


def merge_song_play_counts(spark: SparkSession, tables_dir: str,
                           state_dir: str | None = None) -> DataFrame:
    """Merge the landed export files into per-song play counts, each file once;
    returns the counts after the merge."""
    state_dir = state_dir or new_run_dir(spark, "merge-song-counts")
    return merge.merge_files(spark, play_log_lines(spark, tables_dir), state_dir, merge.SONG_COUNTS)


def load_play_tuples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.load_play_tuples_job(spark, table_path(tables_dir, PLAY_LOG_LINES))


def load_play_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.load_play_table_job(spark, table_path(tables_dir, PLAY_LOG_LINES))


def top_rating_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.top_rating_user_job(spark, table_path(tables_dir, PLAY_LOG_LINES))


def top_rating_user_by_text_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.top_rating_user_by_text_id_job(spark, table_path(tables_dir, PLAY_LOG_LINES))


def most_played_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.most_played_songs_job(spark, table_path(tables_dir, PLAY_LOG_LINES))


# Expected-result SQL (DuckDB, tables as views under their names).

# Fields split on commas with empty trailing fields dropped.
_FIELDS = (
    "CASE WHEN regexp_full_match(value, ',+') THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(value, ',+$', ''), ',') END"
)

DROP_HEADER_LINES_SQL = """
SELECT file_name, line_no, value FROM play_log_lines
WHERE value <> (SELECT value FROM play_log_lines WHERE line_no = 1 ORDER BY file_name LIMIT 1)
"""

DROP_HEADER_PREFIX_SQL = """
SELECT file_name, line_no, value FROM play_log_lines WHERE NOT starts_with(value, 'userId')
"""

DROP_SHORT_LINES_SQL = f"""
SELECT file_name, line_no, value FROM play_log_lines WHERE len({_FIELDS}) >= 3
"""

_FIELD = '("[^"]*"|[^,"]*)'
_THREE = f"^{_FIELD},{_FIELD},{_FIELD}$"
_TWO_OR_THREE = f"^{_FIELD},{_FIELD}(?:,{_FIELD})?$"


def _classified(shape: str) -> str:
    return f"""
WITH f AS (
  SELECT file_name, line_no, landed_at, value,
         regexp_full_match(value, '[\\x00-\\x20]*') AS blank,
         lower(regexp_replace(value, '^' || chr(65279), '')) IN
             ('userid,songid,rating', 'user_id,song_id,rating') AS header,
         regexp_matches(value, '{shape}') AS shaped,
         regexp_replace(regexp_extract(value, '{shape}', 1), '^"(.*)"$', '\\1') AS u,
         regexp_replace(regexp_extract(value, '{shape}', 2), '^"(.*)"$', '\\1') AS s,
         regexp_replace(regexp_extract(value, '{shape}', 3), '^"(.*)"$', '\\1') AS r
  FROM play_log_lines
), g AS (
  SELECT *, regexp_replace(r, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS rt,
         CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS INTEGER) END AS ui,
         CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS INTEGER) END AS si
  FROM f
), h AS (
  SELECT *, CASE WHEN regexp_full_match(rt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                      OR rt = 'NaN' THEN TRY_CAST(rt AS DOUBLE) END AS rd
  FROM g
)
SELECT file_name, line_no, landed_at, value,
       CASE WHEN blank THEN 'blank' WHEN header THEN 'header'
            WHEN shaped AND ui IS NOT NULL AND si IS NOT NULL AND (r = '' OR rd IS NOT NULL)
            THEN 'valid' ELSE 'malformed' END AS status,
       ui, si, rd
FROM h
"""


_CLASSIFIED = _classified(_THREE)
_CLASSIFIED_SHORT = _classified(_TWO_OR_THREE)

VALIDATE_PLAY_LINES_SQL = f"""
SELECT file_name, line_no, status,
       CASE WHEN status = 'valid' THEN ui END AS user_id,
       CASE WHEN status = 'valid' THEN si END AS song_id,
       CASE WHEN status = 'valid' THEN rd END AS rating
FROM ({_CLASSIFIED_SHORT})
"""

INGEST_PLAYS_WITH_QUARANTINE_SQL = f"""
SELECT file_name, line_no, ui AS user_id, si AS song_id, rd AS rating
FROM ({_CLASSIFIED_SHORT}) WHERE status = 'valid'
"""

INGEST_THREE_FIELD_PLAYS_SQL = f"""
SELECT file_name, line_no, ui AS user_id, si AS song_id, rd AS rating
FROM ({_CLASSIFIED}) WHERE status = 'valid'
"""

PLAY_FILE_QUALITY_REPORT_SQL = f"""
SELECT file_name, MAX(landed_at) AS landed_at, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE status = 'header') AS header_lines,
       COUNT(*) FILTER (WHERE status = 'blank') AS blank_lines,
       COUNT(*) FILTER (WHERE status = 'valid') AS valid_lines,
       COUNT(*) FILTER (WHERE status = 'malformed') AS malformed_lines,
       COUNT(*) FILTER (WHERE status = 'valid' AND rd IS NOT NULL) AS rated_lines,
       CAST(date_diff('day',
            CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE),
            CAST(MAX(landed_at) AS DATE)) AS INTEGER) AS days_late
FROM ({_CLASSIFIED}) GROUP BY file_name
"""

LATE_LANDING_REPORT_SQL = f"""
SELECT CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS export_date,
       COUNT(*) AS files, COUNT(*) FILTER (WHERE days_late > 0) AS late_files,
       SUM(lines) AS lines, SUM(CASE WHEN days_late > 0 THEN lines ELSE 0 END) AS late_lines,
       MAX(days_late) AS max_days_late
FROM ({PLAY_FILE_QUALITY_REPORT_SQL}) GROUP BY 1
"""

DAILY_PLAY_SUMMARY_SQL = f"""
SELECT CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS export_date,
       COUNT(*) AS plays, COUNT(rd) AS rated_plays, AVG(rd) AS mean_rating,
       COUNT(DISTINCT ui) AS listeners, COUNT(DISTINCT si) AS songs
FROM ({_CLASSIFIED}) WHERE status = 'valid' GROUP BY 1
"""

MERGE_USER_RATING_TOTALS_SQL = f"""
SELECT ui AS user_id, COUNT(*) AS plays, COUNT(rd) AS rating_count, SUM(rd) AS rating_sum
FROM ({_CLASSIFIED}) WHERE status = 'valid' GROUP BY ui
"""

MERGE_SONG_PLAY_COUNTS_SQL = f"""
SELECT si AS song_id, COUNT(*) AS play_count
FROM ({_CLASSIFIED}) WHERE status = 'valid' GROUP BY si
"""
