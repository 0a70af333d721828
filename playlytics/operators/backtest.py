"""Test the song recommender on plays that came after those it learned from.

The plays are split by time. What listeners rated before the split trains the
model, what they rated later shows how well it does, next to a baseline that
predicts the mean rating and recommends the songs with most ratings.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlytics.operators.best_products import best_products
from playlytics.operators.listening import distinct_plays
from playlytics.operators.ranking import numbered
from playlytics.operators.recommend import TOP_N, fit_recommender
from playlytics.workdir import shared_dir

TEST_DAYS = 14

RESULT_SCHEMA = ("recommender STRING, train_ratings BIGINT, test_ratings BIGINT, train_rmse DOUBLE, "
                 "test_rmse DOUBLE, listeners BIGINT, hits BIGINT")


def backtest(plays: DataFrame, test_days: int = TEST_DAYS, n: int = TOP_N) -> DataFrame:
    """One row for ``factors``, the rating factor model, and one for ``baseline``.

    Training ratings are those played more than ``test_days`` days before the UTC
    day of the latest play. Of the others, those of known listeners and songs are
    tested. ``listeners`` counts who rated a song in the test that they had not
    rated before, ``hits`` those of them for whom one of these songs is among the
    ``n`` best of the songs they had not rated before.
    """
    spark = plays.sparkSession
    shared_dir(spark)
    days = F.floor(F.unix_seconds("played_at") / 86400)
    last_day = plays.agg(F.max(days)).first()[0]
    split = F.lit(0 if last_day is None else timedelta(days=last_day - test_days).total_seconds()).cast("long")
    ratings = distinct_plays(plays).where("rating is not null and not isnan(rating) and abs(rating) < double('infinity')").select(
        "user_id", "song_id", "rating", (F.unix_seconds("played_at") >= split).alias("later"))
    # The model takes ids of 32 bits. Numbers in order of the ids keep ties as they are.
    for column in ("user_id", "song_id"):
        ratings = ratings.join(numbered(ratings, column), column).drop(column).withColumnRenamed("number", column)
    ratings = ratings.checkpoint()
    train = ratings.where("not later").drop("later")
    if train.isEmpty():
        return spark.createDataFrame([(name, 0, 0, None, None, 0, 0) for name in ("factors", "baseline")], RESULT_SCHEMA)
    test = ratings.where("later").drop("later").join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("song_id").distinct(), "song_id", "left_semi").checkpoint()
    fresh = test.select("user_id", "song_id").distinct().join(train, ["user_id", "song_id"], "left_anti").checkpoint()
    # Only listeners who can be a hit need a list.
    asked = train.join(fresh, "user_id", "left_semi").groupBy(F.col("user_id").alias("id")).agg(
        F.collect_set("song_id").alias("excluded"))

    model = fit_recommender(train.withColumn("rating", F.col("rating").cast("float")))
    mean = F.lit(train.agg(F.avg("rating")).first()[0])
    factors = best_products(asked.join(model.userFactors, "id"), model.itemFactors, n)
    popular = best_products(asked.withColumn("features", F.array(F.lit(1.0).cast("float"))), _by_ratings(train), n)
    return _row("factors", model.transform(train), model.transform(test), F.col("prediction"), fresh, factors).unionByName(
        _row("baseline", train, test, mean, fresh, popular))


def _by_ratings(train: DataFrame) -> DataFrame:
    """Songs with one feature that grows with their number of ratings: its place
    among all such numbers, which stays small enough for single precision."""
    songs = train.groupBy(F.col("song_id").alias("id")).agg(F.count("*").alias("ratings"))
    levels = songs.select("ratings").distinct().withColumn("level", F.row_number().over(Window.orderBy("ratings")))
    return songs.join(levels, "ratings").select("id", F.array(F.col("level").cast("float")).alias("features"))


def _row(name: str, train: DataFrame, test: DataFrame, prediction: Column, fresh: DataFrame, best: DataFrame) -> DataFrame:
    error = F.col("rating") - prediction.cast("double")
    scores = [df.agg(F.count("*").alias(f"{part}_ratings"), F.sqrt(F.avg(error * error)).alias(f"{part}_rmse"))
              for part, df in (("train", train), ("test", test))]
    listed = best.select(F.col("id").alias("user_id"), F.explode("best.id").alias("song_id"))
    hits = fresh.join(listed, ["user_id", "song_id"]).agg(F.count_distinct("user_id").alias("hits"))
    listeners = fresh.agg(F.count_distinct("user_id").alias("listeners"))
    # Four tables of one row each.
    row = scores[0].join(scores[1]).join(listeners).join(hits)
    return row.select(F.lit(name).alias("recommender"), "train_ratings", "test_ratings", "train_rmse", "test_rmse", "listeners", "hits")
