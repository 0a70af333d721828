"""Styles of songs, found from who listens to them.

A factor model of who played what places songs near each other that the same
listeners play. Only the direction of a song's factors counts, as their length
follows its popularity. Songs are then clustered by direction.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.operators.ranking import numbered
from playlytics.workdir import shared_dir

STYLES = 12
LEAST_LISTENERS = 10
FACTORS = 12


def song_styles(plays: DataFrame, styles: int = STYLES, least_listeners: int = LEAST_LISTENERS, seed: int = 1) -> DataFrame:
    """``(song_id, style)`` for songs that at least ``least_listeners`` different
    listeners played. How often someone played a song doesn't matter."""
    shared_dir(plays.sparkSession)
    played = plays.select("user_id", "song_id").distinct()
    songs = played.groupBy("song_id").agg(F.count("*").alias("listeners")).where(F.col("listeners") >= least_listeners)
    played = played.join(songs.select("song_id"), "song_id")
    # The model takes ids of 32 bits.
    users, numbers = (numbered(played, c).withColumnRenamed("number", c[:4]) for c in ("user_id", "song_id"))
    played = played.join(users, "user_id").join(numbers, "song_id").select("user", "song", F.lit(1.0).alias("played")).checkpoint()
    if played.isEmpty():
        return songs.select("song_id", F.lit(0).alias("style"))
    model = ALS(userCol="user", itemCol="song", ratingCol="played", implicitPrefs=True, rank=FACTORS, alpha=10.0,
                regParam=0.1, seed=seed).fit(played)
    factors = Normalizer(inputCol="vector", outputCol="direction").transform(
        model.itemFactors.select(F.col("id").alias("song"), array_to_vector("features").alias("vector"))).drop("vector").checkpoint()
    if factors.select("direction").distinct().limit(2).count() < 2:
        return songs.select("song_id", F.lit(0).alias("style"))
    clusters = KMeans(k=styles, featuresCol="direction", predictionCol="style", seed=seed, maxIter=50).fit(factors)
    return clusters.transform(factors).join(numbers, "song").select("song_id", "style")
