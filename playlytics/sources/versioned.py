"""Tables published as immutable versions with a commit log.

A job that must replace its earlier output, or update a table in place, writes
each new state to a fresh ``v=<version>`` folder and then appends one small
commit record. Readers take the latest committed version. A job that dies
before its commit leaves only an unreferenced folder, so a rerun is safe and
nothing has to be deleted; old versions stay readable for audits and can be
expired by the storage's own retention rules.

Versions are zero-padded nanosecond timestamps with a random suffix, so they
sort by time as text.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"

#: Files of different partitions that a task keeps open at a time.
OPEN_FILES = 8

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def keep_files_open(spark: SparkSession) -> None:
    """Let this session's writes do without the sort that ``unsorted_partitions``
    describes. Streams need it for as long as they run: they look the setting up
    in every batch."""
    spark.conf.set(_OPEN_FILES, str(max(OPEN_FILES, int(spark.conf.get(_OPEN_FILES)))))


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Writes in here put each row straight into its partition's file. Spark
    otherwise sorts all rows of a task by partition first, which takes memory
    for all of them; now it sorts only the rows it reads after ``OPEN_FILES``
    partitions have a file."""
    before = spark.conf.get(_OPEN_FILES)
    keep_files_open(spark)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def new_version(prefix: int | None = None) -> str:
    """A fresh version name. With ``prefix`` (a streaming batch id) versions
    sort by batch first, so a replayed batch supersedes its earlier attempt."""
    lead = prefix if prefix is not None else time.time_ns()
    return f"{lead:020d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(table_dir: str, version: str) -> str:
    return f"{table_dir.rstrip('/')}/v={version}"


def write_version(df: DataFrame, table_dir: str, version: str,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a not-yet-committed version; returns its folder."""
    path = version_path(table_dir, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_partitions(df.sparkSession):
        writer.parquet(path)
    return path


def commit(spark: SparkSession, table_dir: str, version: str) -> None:
    """Make ``version`` the current one with a single one-row append."""
    spark.createDataFrame([(version,)], "version STRING").coalesce(1).write.mode(
        "append"
    ).parquet(f"{table_dir.rstrip('/')}/{COMMITS}")


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
            prefix: int | None = None) -> str:
    """Write ``df`` as the new current version of the table; returns its folder."""
    version = new_version(prefix)
    path = write_version(df, table_dir, version, partition_by)
    commit(df.sparkSession, table_dir, version)
    return path


def current_version(spark: SparkSession, table_dir: str, commits_dir: str | None = None) -> str | None:
    """The latest committed version, or None before the first commit."""
    try:
        log = spark.read.parquet(commits_dir or f"{table_dir.rstrip('/')}/{COMMITS}")
    except AnalysisException:
        return None
    return log.agg(F.max("version")).first()[0]


def read_current(spark: SparkSession, table_dir: str, schema: str | None = None,
                 commits_dir: str | None = None) -> DataFrame | None:
    """The current version of the table, or None (or an empty frame when
    ``schema`` is given) before the first commit."""
    version = current_version(spark, table_dir, commits_dir)
    if version is None:
        return spark.createDataFrame([], schema) if schema else None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(table_dir, version))
