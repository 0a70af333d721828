"""Song recommendations from an explicit-feedback rating factor model.

The model is ``pyspark.ml`` ALS: rank 10, 10 iterations, regularization 0.1.
A prediction is the dot product of a listener's and a song's factors,
unbounded and unclipped. Training rows are plays with both ids and a numeric
rating, as float; repeated rows each count.

ALS always gets a seed, since PySpark's default seed is a string hash that can
differ between processes.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.operators.best_products import best_products

RANK = 10
MAX_ITER = 10
REG_PARAM = 0.1
SEED = 1
TOP_N = 5
# Listeners and songs are each dealt into so many blocks, or into more if a block would
# get more ratings than this. In each iteration a listener's or song's factors go to all
# blocks that need them, so more blocks than necessary only add to what is shuffled.
# The size of the cluster makes no difference.
BLOCKS = 10
BLOCK_RATINGS = 30_000_000
# To score rated pairs, listeners and songs are each dealt into so many groups, or into
# more if one group of each would share more ratings than this. More groups need less
# memory in a task, but every factor is copied once for each.
GROUPS = 4
GROUP_RATINGS = 3_000_000


def factor_blocks(ratings: int) -> int:
    """Into how many blocks listeners and songs are dealt to learn from so many ratings."""
    return max(BLOCKS, -(-ratings // BLOCK_RATINGS))


def fit_recommender(training: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER,
                    reg_param: float = REG_PARAM, seed: int = SEED,
                    blocks: int | None = None) -> ALSModel:
    """Fit ALS on ``(user_id, song_id, rating float)`` training rows. The result
    depends a little on ``blocks``, which follows the number of ratings if not given."""
    blocks = blocks or factor_blocks(training.count())
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        userCol="user_id",
        itemCol="song_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        implicitPrefs=False,
        nonnegative=False,
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        # Blocks kept in memory would leave too little of it for building large ones.
        intermediateStorageLevel="DISK_ONLY",
    )
    return als.fit(training)


def factor_table(model: ALSModel) -> DataFrame:
    """``(side, id, position, value)``: one row per factor component, side
    ``'user'`` or ``'song'``."""

    def side(factors: DataFrame, name: str) -> DataFrame:
        return factors.select(
            F.lit(name).alias("side"),
            F.col("id").cast("int").alias("id"),
            F.posexplode("features").alias("position", "value"),
        ).select("side", "id", F.col("position").cast("int"), F.col("value").cast("float"))

    return side(model.userFactors, "user").unionByName(side(model.itemFactors, "song"))


def recommend_songs(model: ALSModel, n: int = TOP_N) -> DataFrame:
    """``(user_id, recommendations)``: each trained listener's ``n`` best-scoring
    trained songs, best first, as ``array<struct<song_id, rating>>``. Songs the
    listener already rated may appear."""
    users = model.userFactors.withColumn("excluded", F.lit(None).cast("array<int>"))
    return best_products(users, model.itemFactors, n).select(
        F.col("id").alias("user_id"), F.col("best").cast("array<struct<song_id:int,rating:float>>").alias("recommendations"))


def recommend_unrated_songs(model: ALSModel, training: DataFrame, n: int = TOP_N) -> DataFrame:
    """``(user_id, rank, song_id, score)``: each listener's ``n`` best-scoring
    trained songs among those they have not rated; equal scores go to the
    smaller song id. A listener who rated all songs has no row."""
    # At most as many ids as there are songs, however many ratings a listener has.
    rated = training.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("song_id").alias("excluded"))
    return best_products(model.userFactors.join(rated, "id", "left"), model.itemFactors, n).select(
        F.col("id").alias("user_id"), F.posexplode("best").alias("position", "song")).select(
        "user_id", (F.col("position") + 1).alias("rank"), F.col("song.id").alias("song_id"), "song.score")


def pair_groups(ratings: int) -> int:
    """Into how many groups listeners and songs are dealt to score so many ratings."""
    return max(GROUPS, math.ceil(math.sqrt(ratings / GROUP_RATINGS)))


def score_rated_pairs(model: ALSModel, training: DataFrame, groups: int | None = None) -> DataFrame:
    """``(user_id, song_id, mean_rating, prediction)`` for every distinct pair
    in training: the pair's mean training rating and the model's score.

    A partition holds the ratings that one group of listeners gave one group of
    songs, with the factors of both. So ratings are shuffled once, and never with
    factors attached."""
    groups = groups or pair_groups(training.count())

    def group(name: str) -> Column:
        return F.pmod(F.hash(F.col(name).cast("int")), F.lit(groups))

    def dealt(rows: DataFrame, users: Column, songs: Column) -> DataFrame:
        return rows.withColumn("part", users * groups + songs).repartitionById(groups * groups, "part")

    def copied(factors: DataFrame, name: str) -> DataFrame:
        """Factors for each group of the other side. A group's are hashed, which is
        faster than sorting all pairs, unless they are too many for a task's memory."""
        join = "shuffle_hash" if factors.count() <= groups * GROUP_RATINGS else "merge"
        every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other")
        return factors.select(F.col("id").alias(f"{name}_id"), F.col("features").alias(f"{name}_factors"), every).hint(join)

    users = dealt(copied(model.userFactors, "user"), group("user_id"), F.col("other"))
    songs = dealt(copied(model.itemFactors, "song"), F.col("other"), group("song_id"))
    pairs = dealt(training, group("user_id"), group("song_id")).groupBy("part", "user_id", "song_id").agg(
        F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )
    products = [F.col("user_factors")[i] * F.col("song_factors")[i] for i in range(model.rank)]
    return (
        pairs.join(users.drop("other"), ["part", "user_id"])
        .join(songs.drop("other"), ["part", "song_id"])
        .select("user_id", "song_id", "mean_rating", reduce(Column.__add__, products).alias("prediction"))
        .dropna(subset=["prediction"])
    )


def training_error(model: ALSModel, training: DataFrame) -> DataFrame:
    """One row ``(ratings, baseline_rmse, rmse)``: the number of training rows,
    the error of predicting the mean training rating, and the model's error."""
    scored = model.transform(training)
    r = F.col("rating").cast("double")
    err = r - F.col("prediction").cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.stddev_pop(r).alias("baseline_rmse"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )
