"""The play log tables, one Parquet file or folder each under a tables folder.

* ``play_log``       -- typed plays ``(user_id int, song_id int, rating double)``;
  one row per play, no key, repeats count.
* ``play_log_lines`` -- raw export lines ``(file_name, line_no, landed_at, value)``.
* ``text_lines``     -- free-text notes ``(file_name, line_no, value)``.
* ``timed_plays``    -- plays with their time ``(play_id, user_id, song_id, played_at, received_at, rating)``.

Reads are lazy: selections and filters applied later reach the Parquet scan
as column pruning and pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAY_LOG = "play_log"
PLAY_LOG_LINES = "play_log_lines"
TEXT_LINES = "text_lines"
TIMED_PLAYS = "timed_plays"

PLAY_LOG_SCHEMA = "user_id INT, song_id INT, rating DOUBLE"
PLAY_LOG_LINES_SCHEMA = "file_name STRING, line_no INT, landed_at TIMESTAMP, value STRING"
TEXT_LINES_SCHEMA = "file_name STRING, line_no INT, value STRING"
TIMED_PLAYS_SCHEMA = ("play_id BIGINT, user_id BIGINT, song_id BIGINT, played_at TIMESTAMP, "
                      "received_at TIMESTAMP, rating DOUBLE")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def play_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PLAY_LOG)


def play_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PLAY_LOG_LINES)


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TEXT_LINES)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream of appended Parquet files.

    Works whether the table is a single ``name.parquet`` file or a folder of
    part files; files added to the folder later are picked up as they appear.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(tables_dir, name))


def stream_folder(spark: SparkSession, path: str, schema: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files landing in a folder, as a stream; each file is read
    once, in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
