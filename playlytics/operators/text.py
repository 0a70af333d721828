"""Word counts over free text.

Tokens are the pieces between U+0020 spaces (see ``functions.tokens``). Counts
are a partial-plus-final aggregation, so very frequent words are combined
map-side and never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions.tokens import has_tokens, token_array
from playlytics.operators.ranking import top_with_ties


def tokenize(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, ``position``
    (0-based index in its line) and ``word``."""
    kept = [c for c in keep if c in lines.columns]
    return lines.where(has_tokens(F.col("value"))).select(
        *kept, F.posexplode(token_array(F.col("value"))).alias("position", "word")
    ).withColumn("position", F.col("position").cast("int"))


def words(lines: DataFrame) -> DataFrame:
    """Just the tokens, one row each."""
    return lines.where(has_tokens(F.col("value"))).select(
        F.explode(token_array(F.col("value"))).alias("word")
    )


def word_count(lines: DataFrame) -> DataFrame:
    """``(word, word_count)`` for every distinct token, the empty token included."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def top_words(lines: DataFrame, n: int = 20) -> DataFrame:
    """Tokens ranked within the top ``n`` counts, ties at the cut included:
    ``(word, word_count, rank)``."""
    return top_with_ties(word_count(lines), "word_count", n).select("word", "word_count", "rank")
