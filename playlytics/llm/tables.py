"""Reading documents and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.sources.tables import read_table
from playlytics.workdir import new_run_dir

#: Words are separated by the ASCII blank characters, in every operator here.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, read back from a fresh table in the shared folder.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks, and Spark knows the table's real size
    when it chooses how to join it. The shuffles that made the table are deleted
    as soon as it is complete.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, label)
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def words(text) -> F.Column:
    """The words of a text column as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")
