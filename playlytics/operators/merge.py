"""Upserting landed export files into running totals, exactly once per file.

A totals table keyed by listener (or by song) is updated from landed files as
they arrive. Each merge:

1. drops the lines of files already recorded in the ledger, so merging a file
   again has no effect;
2. adds up every new file's valid plays per key, in one pass over the lines,
   and writes these deltas;
3. records the files in the ledger, which makes their deltas count;
4. folds all deltas that the totals lack into a new version of the totals, and
   records which files that version holds.

Every file is a unit of its own. The current totals are the latest version plus
the deltas of files it lacks. So a merge that dies loses nothing that the ledger
holds, and merges may run at the same time: each adds its own files, and a file
that two of them merged counts once. Every step writes to a fresh folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.functions.lines import VALID, with_line_status
from playlytics.sources.versioned import new_version

LEDGER = "merged_files"
DELTAS = "deltas"
TOTALS = "totals"
FOLDED = "folded_files"
FILES_SCHEMA = "file_name STRING, version STRING"


@dataclass(frozen=True)
class TotalsSpec:
    """What a totals table is keyed by and how its columns add up."""

    key: str
    schema: str
    measures: tuple[tuple[str, Callable[[], Column]], ...]


USER_TOTALS = TotalsSpec(
    key="user_id",
    schema="user_id INT, plays BIGINT, rating_count BIGINT, rating_sum DOUBLE",
    measures=(
        ("plays", lambda: F.count(F.lit(1))),
        ("rating_count", lambda: F.count("rating")),
        ("rating_sum", lambda: F.sum("rating")),
    ),
)

SONG_COUNTS = TotalsSpec(
    key="song_id",
    schema="song_id INT, play_count BIGINT",
    measures=(("play_count", lambda: F.count(F.lit(1))),),
)


def _write(df: DataFrame, state_dir: str, table: str, version: str) -> None:
    df.write.parquet(f"{state_dir.rstrip('/')}/{table}/version={version}")


def _read(spark: SparkSession, state_dir: str, table: str, schema: str) -> DataFrame:
    """All versions of a table; ``version`` is its partition column."""
    try:
        return spark.read.schema(schema).parquet(f"{state_dir.rstrip('/')}/{table}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merged_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ledger: ``(file_name, version)`` for every file merged so far, with
    the version of the deltas that count for it."""
    return _read(spark, state_dir, LEDGER, FILES_SCHEMA).groupBy("file_name").agg(F.min("version").alias("version"))


def _fold(spark: SparkSession, state_dir: str, spec: TotalsSpec) -> tuple[DataFrame, DataFrame]:
    """The totals over all merged files, and the names of these files."""
    folded = _read(spark, state_dir, FOLDED, FILES_SCHEMA)
    latest = folded.agg(F.max("version")).first()[0]
    held = folded.where(F.col("version") == latest).select("file_name")
    pending = merged_files(spark, state_dir).join(held, "file_name", "left_anti")
    # One version per merge that the totals lack, so that only its files are read.
    versions = [r.version for r in pending.select("version").distinct().collect()]
    deltas = (
        _read(spark, state_dir, DELTAS, f"file_name STRING, {spec.schema}, version STRING")
        .where(F.col("version").isin(versions) & F.col(spec.key).isNotNull())
        .join(pending, ["file_name", "version"], "left_semi")
    )
    totals = _read(spark, state_dir, TOTALS, f"{spec.schema}, version STRING").where(F.col("version") == latest)
    names = [name for name, _ in spec.measures]
    added = (
        totals.select(spec.key, *names).unionByName(deltas.select(spec.key, *names))
        .groupBy(spec.key).agg(*[F.sum(name).alias(name) for name in names])
    )
    return added, held.unionByName(pending.select("file_name"))


def current_totals(spark: SparkSession, state_dir: str, spec: TotalsSpec) -> DataFrame:
    """The totals over every merged file (empty before the first merge)."""
    return _fold(spark, state_dir, spec)[0]


def merge_files(spark: SparkSession, lines: DataFrame, state_dir: str, spec: TotalsSpec) -> DataFrame:
    """Merge the landed files in ``lines`` into the totals under ``state_dir``
    and return the totals after the merge. Files already merged are skipped; a
    file's lines must all be there when it is merged."""
    fresh = lines.select("file_name", "value").join(merged_files(spark, state_dir), "file_name", "left_anti")
    # Lines that are no plays fall under a null key, so a file without plays is
    # recorded as well.
    key = F.when(F.col("status") == VALID, F.col(spec.key)).alias(spec.key)
    version = new_version()
    _write(
        with_line_status(fresh).groupBy("file_name", key).agg(*[measure().alias(name) for name, measure in spec.measures]),
        state_dir, DELTAS, version)
    files = _read(spark, state_dir, DELTAS, FILES_SCHEMA).where(F.col("version") == version).select("file_name").distinct()
    if not files.isEmpty():
        # A single file appears at once or not at all.
        _write(files.coalesce(1), state_dir, LEDGER, version)
        totals, held = _fold(spark, state_dir, spec)
        version = new_version()
        _write(totals, state_dir, TOTALS, version)
        _write(held.coalesce(1), state_dir, FOLDED, version)
    return current_totals(spark, state_dir, spec)
