"""Recommendations from the ratings of similar listeners.

Similar listeners are found without comparing listeners pairwise. Each
listener's taste is their factor vector from the rating model; the signs of
its projections on ``bits`` random hyperplanes form a signature (random
hyperplane hashing), and listeners with the same signature point the same way
in taste space, so their cosine similarity is high. Those listeners form a
neighbourhood, sized to hold about ``NEIGHBOURHOOD_SIZE`` listeners on average.

A song's score for a neighbourhood is the sum of the ratings its members gave
it: user-based collaborative filtering with equal similarity inside the
neighbourhood, so a song scores high when many similar listeners rated it
well. (Ranking by the mean rating instead favours songs one neighbour loved.) Each listener gets the best-scoring songs of their neighbourhood
that they have not rated.

Everything is an aggregate or an equi-join: ratings are tagged with their
rater's neighbourhood and summed per (neighbourhood, song). A listener who
rated ``r`` songs needs at most ``n + r`` of the neighbourhood's songs to be
left with ``n`` unrated ones; listeners are grouped by that need into
power-of-two bands and joined only with that many of their neighbourhood's
top songs, so the candidate rows stay within twice what is needed and no
listener is capped.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlytics.operators.ranking import top_n_per_key

NEIGHBOURHOOD_SIZE = 64
HYPERPLANE_SEED = 20240607
TOP_N = 5


def _dot(features: Column, plane: np.ndarray) -> Column:
    weights = F.array(*[F.lit(float(w)) for w in plane])
    products = F.zip_with(features, weights, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def signature_bits(listeners: int, size: int = NEIGHBOURHOOD_SIZE) -> int:
    """Hyperplanes needed for neighbourhoods of about ``size`` listeners."""
    return max(1, math.ceil(math.log2(max(1.0, listeners / size))))


def taste_neighbourhoods(model: ALSModel, bits: int | None = None,
                         seed: int = HYPERPLANE_SEED) -> DataFrame:
    """``(user_id, neighbourhood)``: each trained listener's taste signature."""
    factors = model.userFactors
    if bits is None:
        bits = signature_bits(factors.count())
    planes = np.random.default_rng(seed).standard_normal((bits, model.rank))
    signature = F.lit(0)
    for i, plane in enumerate(planes):
        signature = signature + F.when(_dot(F.col("features"), plane) >= 0, F.lit(1 << i)).otherwise(0)
    return factors.select(F.col("id").cast("int").alias("user_id"), signature.alias("neighbourhood"))


def neighbourhood_song_scores(training: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """``(neighbourhood, song_id, score, raters)``: the sum of the ratings a
    neighbourhood's members gave each song, and how many ratings it got."""
    tagged = training.join(neighbourhoods, on="user_id")
    return tagged.groupBy("neighbourhood", "song_id").agg(
        F.sum(F.col("rating").cast("double")).alias("score"),
        F.count(F.lit(1)).alias("raters"),
    )


def knn_song_recommendations(model: ALSModel, training: DataFrame, n: int = TOP_N,
                             neighbourhoods: DataFrame | None = None) -> DataFrame:
    """``(user_id, rank, song_id, score)``: each listener's ``n`` best songs by
    their neighbourhood's ratings, among songs they have not rated; equal
    scores go to the smaller song id."""
    neighbourhoods = neighbourhoods if neighbourhoods is not None else taste_neighbourhoods(model)
    band = F.ceil(F.log2(F.lit(n) + F.col("rated_songs"))).cast("int")
    # Nobody rated more songs than they gave ratings, which are counted without
    # shuffling them.
    top_band = training.groupBy("user_id").agg(F.count(F.lit(1)).alias("rated_songs")).agg(F.max(band)).first()[0]
    if top_band is None:
        spark = training.sparkSession
        return spark.createDataFrame([], "user_id INT, rank INT, song_id INT, score DOUBLE")
    rated = training.select("user_id", "song_id").distinct()
    needs = (
        rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("rated_songs"))
        .join(neighbourhoods, on="user_id")
        .withColumn("band", band)
    )
    # Only ranks up to the largest band are ever needed.
    scores = neighbourhood_song_scores(training, neighbourhoods)
    order = [F.col("score").desc(), F.col("song_id").asc()]
    ranked = top_n_per_key(scores, "neighbourhood", order, 2 ** top_band, by="song_id",
                           rank_col="song_rank")
    # A song ranked r serves every band b with 2^b >= r that its neighbourhood may have:
    # at most log2 copies.
    bands = needs.groupBy("neighbourhood").agg(F.max("band").alias("last_band"))
    banded = ranked.join(bands, on="neighbourhood").where(F.col("song_rank") <= F.pow(F.lit(2), F.col("last_band"))).withColumn(
        "band",
        F.explode(F.sequence(F.ceil(F.log2(F.col("song_rank"))).cast("int"), F.col("last_band"))),
    )
    candidates = needs.join(banded.drop("last_band"), on=["neighbourhood", "band"]).where(
        F.col("song_rank") <= F.lit(n) + F.col("rated_songs")
    ).select("user_id", "song_id", "score")
    unrated = candidates.join(rated, on=["user_id", "song_id"], how="left_anti")
    # Every task keeps only its n best songs of a listener before they are shuffled,
    # so that no task ranks all of a listener's candidates.
    best = Window.partitionBy("user_id").orderBy(*order)
    return unrated.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "user_id", "rank", "song_id", "score"
    )
