"""Approximate counts and quantiles that stay cheap at any scale.

* Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``,
  read with ``hll_sketch_estimate``). A sketch is one compact binary value per
  group: it counts exactly while a group is small (list and set modes) and
  only grows into a register array (2^lgConfigK registers) when the group is
  large, so the long tail of small groups costs almost nothing and a hot group
  is merged from per-task sketches without gathering its members. Sketches
  are mergeable, so partial results combine map-side before the shuffle.
  Per group the precision is lgConfigK 12 (about 1.6% relative standard
  error on large groups); the single global counts use lgConfigK 16 (about
  0.4%). Spark's older ``approx_count_distinct`` keeps a fixed dense array in
  the aggregation buffer, which at these precisions is far slower.
* Medians use ``percentile_approx``, a mergeable quantile summary with rank
  error ``1/accuracy`` of the group size; 1000 gives 0.1%.
* Heavy hitters need each song's play count only for songs above a threshold;
  counting every song with a partial aggregation is exact and already
  combines the hottest songs map-side, so the threshold is a filter against
  the total as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.operators.text import words

GROUP_LG_K = 12
GLOBAL_LG_K = 16
MEDIAN_ACCURACY = 1000
HEAVY_SHARE = 0.001


def approx_distinct(col: str, lg_k: int) -> Column:
    """Estimated number of distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def _distinct_per_group(plays: DataFrame, key: str, value: str, name: str, lg_k: int) -> DataFrame:
    return (
        plays.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(approx_distinct(value, lg_k).alias(name))
    )


def approx_distinct_listeners_per_song(plays: DataFrame, lg_k: int = GROUP_LG_K) -> DataFrame:
    """``(song_id, listeners)``: estimated distinct listeners of every song."""
    return _distinct_per_group(plays, "song_id", "user_id", "listeners", lg_k)


def approx_distinct_songs_per_user(plays: DataFrame, lg_k: int = GROUP_LG_K) -> DataFrame:
    """``(user_id, songs)``: estimated distinct songs each listener played."""
    return _distinct_per_group(plays, "user_id", "song_id", "songs", lg_k)


def approx_distinct_users(plays: DataFrame, lg_k: int = GLOBAL_LG_K) -> DataFrame:
    """One row ``(users, songs, plays)``: estimated distinct listeners and
    songs, and the exact number of plays."""
    return plays.agg(
        approx_distinct("user_id", lg_k).alias("users"),
        approx_distinct("song_id", lg_k).alias("songs"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_distinct_words(lines: DataFrame, lg_k: int = GLOBAL_LG_K) -> DataFrame:
    """One row ``(distinct_words, tokens)``: estimated distinct tokens (the
    empty token included) and the exact number of token occurrences."""
    return words(lines).agg(
        approx_distinct("word", lg_k).alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def approx_median_rating_per_user(plays: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """``(user_id, median_rating, rating_count)`` over each listener's numeric
    ratings (null and NaN left out); the count is exact."""
    rated = plays.where(
        F.col("user_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    )
    return rated.groupBy("user_id").agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
        F.count(F.lit(1)).alias("rating_count"),
    )


def approx_heavy_hitter_songs(plays: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """``(song_id, est_plays)`` for songs with at least ``share`` of all plays
    that name a song."""
    songs = plays.where(F.col("song_id").isNotNull())
    total = songs.agg(F.count(F.lit(1))).scalar()
    counts = songs.groupBy("song_id").agg(F.count(F.lit(1)).alias("est_plays"))
    return counts.where(F.col("est_plays") >= F.lit(share) * total)
