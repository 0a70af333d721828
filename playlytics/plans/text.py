"""Jobs over the free-text notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import text
from playlytics.sources.tables import TEXT_LINES, table_path, text_lines


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tokenize(text_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.top_words(text_lines(spark, tables_dir))


def word_count_job(spark: SparkSession, lines_path: str, source_format: str = "parquet") -> DataFrame:
    """Word counts of the text at ``lines_path``: a Parquet table with a
    ``value`` column (``source_format="parquet"``) or plain text files, one
    line per row (``"text"``)."""
    if source_format == "text":
        lines = spark.read.text(lines_path)
    elif source_format == "parquet":
        lines = spark.read.parquet(lines_path).select("value")
    else:
        raise ValueError(f"unknown text format {source_format!r}; use 'parquet' or 'text'")
    return text.word_count(lines)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word_count_job`` over the notes table of a tables folder."""
    return word_count_job(spark, table_path(tables_dir, TEXT_LINES))


# Expected-result SQL (DuckDB, tables as views under their names). A line of only
# spaces has no tokens; otherwise trailing spaces are dropped and the rest is
# split on single spaces.

_TOKENS = """
SELECT file_name, line_no, CAST(UNNEST(range(0, len(arr))) AS INTEGER) AS position,
       UNNEST(arr) AS word
FROM (SELECT file_name, line_no, string_split(rtrim(value, ' '), ' ') AS arr
      FROM text_lines WHERE NOT regexp_full_match(value, ' +'))
"""

TOKENIZE_TEXT_SQL = _TOKENS

WORD_COUNT_SQL = f"""
SELECT word, COUNT(*) AS word_count FROM ({_TOKENS}) GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT word, word_count, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT word, word_count, RANK() OVER (ORDER BY word_count DESC) AS rnk FROM ({WORD_COUNT_SQL})
) WHERE rnk <= 20
"""
