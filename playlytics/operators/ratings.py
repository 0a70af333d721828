"""Rating filters, per-listener and per-song averages, and the top listeners.

A play is one row ``(user_id, song_id, rating)``; repeated rows are separate
plays and each counts. A null rating is an unrated play: it is left out of
sums, counts and averages. A NaN rating is a rating, so it makes its listener's
sum and average NaN, and NaN ranks above every number.

Averages are ``sum / count`` in double precision from one partial-plus-final
hash aggregation, so the heavy listener's rows are combined map-side before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.operators.ranking import top_with_ties

MIN_RATINGS = 10


def rated_plays(plays: DataFrame) -> DataFrame:
    """Plays that carry a rating (NaN included), all columns unchanged."""
    return plays.where(F.col("rating").isNotNull())


def fill_missing_ratings(plays: DataFrame, value: float = 0.0) -> DataFrame:
    """Null and NaN ratings replaced by ``value``; ids untouched."""
    filled = F.coalesce(F.nanvl(F.col("rating").cast("double"), F.lit(value)), F.lit(value))
    return plays.withColumn("rating", filled)


def training_ratings(plays: DataFrame) -> DataFrame:
    """Rated plays with the rating narrowed to single precision."""
    return rated_plays(plays).withColumn("rating", F.col("rating").cast("float"))


def _totals(plays: DataFrame, key: str) -> DataFrame:
    return (
        plays.where(F.col(key).isNotNull() & F.col("rating").isNotNull())
        .groupBy(key)
        .agg(
            F.sum(F.col("rating").cast("double")).alias("rating_sum"),
            F.count("rating").alias("rating_count"),
        )
    )


def user_rating_totals(plays: DataFrame) -> DataFrame:
    """``(user_id, rating_sum, rating_count)`` for every listener with a rating."""
    return _totals(plays, "user_id")


def active_raters(plays: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Listener totals, kept when the listener gave at least ``min_ratings``."""
    return user_rating_totals(plays).where(F.col("rating_count") >= min_ratings)


def _averages(totals: DataFrame, key: str) -> DataFrame:
    return totals.select(
        key, (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"), "rating_count"
    )


def user_average_ratings(plays: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """``(user_id, avg_rating)`` for listeners with at least ``min_ratings``."""
    return _averages(active_raters(plays, min_ratings), "user_id").drop("rating_count")


def top_rating_user(plays: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """The one listener with the greatest average; ties to the smallest id.
    No row when nobody qualifies."""
    return (
        user_average_ratings(plays, min_ratings)
        .orderBy(F.col("avg_rating").desc(), F.col("user_id").asc())
        .limit(1)
    )


def top_rating_user_lexicographic(plays: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """As ``top_rating_user`` with ids compared as text, so ``'10'`` beats ``'9'``
    on a tie. Accepts integer or text ids."""
    averages = user_average_ratings(
        plays.withColumn("user_id", F.col("user_id").cast("string")), min_ratings
    )
    return averages.orderBy(F.col("avg_rating").desc(), F.col("user_id").asc()).limit(1)


def top_rating_users_leaderboard(plays: DataFrame, n: int = 10,
                                 min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Listeners ranked within the top ``n`` averages, ties at the cut included:
    ``(user_id, avg_rating, rating_count, rank)``."""
    averages = _averages(active_raters(plays, min_ratings), "user_id")
    return top_with_ties(averages, "avg_rating", n).select(
        "user_id", "avg_rating", "rating_count", "rank"
    )


def song_average_ratings(plays: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """``(song_id, avg_rating, rating_count)`` for songs rated at least
    ``min_ratings`` times."""
    totals = _totals(plays, "song_id").where(F.col("rating_count") >= min_ratings)
    return _averages(totals, "song_id")
