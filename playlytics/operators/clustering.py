"""Clustering plays by rating.

Each play is one point whose value is its rating, a missing or NaN rating
counting as 0.0; repeated plays are repeated points. Clusters are numbered by
ascending centre and a point belongs to its nearest centre, ties going to the
lower number.

Scale: every point of equal value behaves identically, so the fit and the
silhouette run on the weighted histogram of distinct values (one aggregation
over the plays, map-side combined) instead of on the plays themselves. The fit
uses ``pyspark.ml`` K-Means with the histogram counts as weights, which has
the same objective as fitting every play, followed by Lloyd steps on the
histogram until the assignment is stable, so that every centre is exactly the
mean of its points. The silhouette with squared Euclidean distance has a
closed form per cluster: the mean squared distance from ``x`` to the points of
cluster ``C`` is ``(x - mean_C)^2 + var_C``. So it needs only the count, mean
and variance of each cluster (``k`` rows), never pairs of points.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators.ratings import fill_missing_ratings
from playlytics.workdir import shared_dir

# Fixed rating centres used by the cluster reports: cluster 0, 1 and 2.
FIXED_CENTRES = (1.0, 4.5, 8.5)


def rating_points(plays: DataFrame) -> DataFrame:
    """``(user_id, rating)``: one point per play, missing and NaN ratings as 0.0."""
    return fill_missing_ratings(plays).select("user_id", "rating")


def rating_features(plays: DataFrame) -> DataFrame:
    """``(user_id, features)`` with a one-element ``array<double>`` per play."""
    return rating_points(plays).select("user_id", F.array("rating").alias("features"))


def rating_vectors(plays: DataFrame) -> DataFrame:
    """As ``rating_features`` with an ML vector, the input ``pyspark.ml`` expects."""
    return rating_points(plays).select(
        "user_id", array_to_vector(F.array("rating")).alias("features")
    )


def nearest_centre(x: Column, centres: list[float] | tuple[float, ...]) -> Column:
    """Index of the nearest centre; on equal distance the lower index wins."""
    candidates = [
        F.struct(((x - F.lit(float(c))) * (x - F.lit(float(c)))).alias("d"), F.lit(i).alias("i"))
        for i, c in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates)).getField("i").cast("int")


def assign_clusters(points: DataFrame, centres=FIXED_CENTRES) -> DataFrame:
    """``(user_id, rating, cluster)``: every point with its nearest centre."""
    return points.select("user_id", "rating", nearest_centre(F.col("rating"), centres).alias("cluster"))


def _centres_frame(spark: SparkSession, centres) -> DataFrame:
    return spark.createDataFrame(
        [(i, float(c)) for i, c in enumerate(centres)], "cluster INT, center DOUBLE"
    )


def cluster_sizes(points: DataFrame, centres=FIXED_CENTRES) -> DataFrame:
    """``(cluster, center, plays, min_rating, max_rating)`` for each non-empty cluster."""
    sizes = (
        assign_clusters(points, centres)
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )
    # k rows: the broadcast is bounded by the number of centres.
    centre_rows = F.broadcast(_centres_frame(points.sparkSession, centres))
    return sizes.join(centre_rows, on="cluster").select(
        "cluster", "center", "plays", "min_rating", "max_rating"
    )


def user_cluster_profile(points: DataFrame, centres=FIXED_CENTRES) -> DataFrame:
    """``(user_id, cluster, plays)``: each listener's points per cluster."""
    return (
        assign_clusters(points.where(F.col("user_id").isNotNull()), centres)
        .groupBy("user_id", "cluster")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def value_histogram(points: DataFrame) -> DataFrame:
    """``(rating, weight)``: the number of points at each distinct value."""
    return points.groupBy("rating").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def _assigned(hist: DataFrame, centres) -> DataFrame:
    return hist.withColumn("cluster", nearest_centre(F.col("rating"), centres))


def _cluster_moments(hist: DataFrame, centres) -> dict[int, tuple[float, float, float]]:
    """``{cluster: (count, mean, variance)}`` for the non-empty clusters, in
    one pass: deviations are summed about each cluster's own centre, a shift
    that keeps the variance free of cancellation."""
    centre_of = F.lit(None).cast("double")
    for i, c in enumerate(centres):
        centre_of = F.when(F.col("cluster") == i, F.lit(float(c))).otherwise(centre_of)
    dev = F.col("rating") - centre_of
    rows = (
        _assigned(hist, centres)
        .groupBy("cluster")
        .agg(
            F.sum("weight").alias("n"),
            F.sum(F.col("weight") * dev).alias("s1"),
            F.sum(F.col("weight") * dev * dev).alias("s2"),
        )
        .collect()
    )
    moments = {}
    for r in rows:
        shift = r.s1 / r.n
        moments[r.cluster] = (r.n, float(centres[r.cluster]) + shift, max(r.s2 / r.n - shift * shift, 0.0))
    return moments


def silhouette_frame(hist: DataFrame, centres,
                     moments: dict[int, tuple[float, float, float]] | None = None) -> DataFrame:
    """One row ``(silhouette)``: the mean silhouette of all points, distances
    being squared differences; a point alone in its cluster scores 0, and the
    value is null with fewer than two non-empty clusters. ``moments`` (count,
    mean, variance per cluster) are computed when not given."""
    spark = hist.sparkSession
    moments = moments if moments is not None else _cluster_moments(hist, centres)
    if len(moments) < 2:
        return spark.createDataFrame([(None,)], "silhouette DOUBLE")
    x = F.col("rating")
    cluster = F.col("cluster")

    def mean_sq_dist(c: int) -> Column:
        _, m, v = moments[c]
        return (x - F.lit(m)) * (x - F.lit(m)) + F.lit(v)

    own = F.lit(None).cast("double")
    own_n = F.lit(None).cast("double")
    for c, (n, _, _) in moments.items():
        own = F.when(cluster == c, mean_sq_dist(c)).otherwise(own)
        own_n = F.when(cluster == c, F.lit(n)).otherwise(own_n)
    a = own * own_n / (own_n - F.lit(1.0))
    b = F.least(*[F.when(cluster != c, mean_sq_dist(c)) for c in moments])
    top = F.greatest(a, b)
    s = (
        F.when(own_n <= 1, F.lit(0.0))
        .when(top == 0, F.lit(0.0))
        .otherwise((b - a) / top)
    )
    return _assigned(hist, centres).agg(
        (F.sum(F.col("weight") * s) / F.sum("weight")).alias("silhouette")
    )


def silhouette_score(points: DataFrame, centres=FIXED_CENTRES) -> DataFrame:
    """Silhouette of the points assigned to ``centres``, as a one-row frame."""
    return silhouette_frame(value_histogram(points), centres)


def fit_clusters(hist: DataFrame, k: int = 3, seed: int = 1
                 ) -> tuple[list[float], dict[int, tuple[float, float, float]]]:
    """Fit ``k`` centres to a value histogram: K-Means weighted by the counts,
    then Lloyd steps until each centre is the mean of its points. Returns the
    centres of the non-empty clusters in ascending order, and each cluster's
    ``(count, mean, variance)`` from the final step."""
    distinct_values = hist.count()
    if distinct_values == 0:
        return [], {}
    features = hist.select(array_to_vector(F.array("rating")).alias("features"), "weight")
    model = KMeans(k=min(k, distinct_values), seed=seed, weightCol="weight").fit(features)
    centres = sorted({float(c[0]) for c in model.clusterCenters()})
    while True:
        centre_of = F.lit(None).cast("double")
        for i, c in enumerate(centres):
            centre_of = F.when(F.col("cluster") == i, F.lit(c)).otherwise(centre_of)
        dev = F.col("rating") - centre_of
        rows = (
            _assigned(hist, centres)
            .groupBy("cluster")
            .agg(
                F.sum("weight").alias("n"),
                (F.sum(F.col("weight") * F.col("rating")) / F.sum("weight")).alias("m"),
                F.sum(F.col("weight") * dev * dev).alias("ss"),
            )
            .collect()
        )
        rows = sorted(rows, key=lambda r: r.m)
        refined = [r.m for r in rows]
        if len(refined) == len(centres) and all(
            math.isclose(p, q, rel_tol=1e-12, abs_tol=1e-12) for p, q in zip(refined, centres)
        ):
            # Stable: deviations were taken about the means themselves.
            return refined, {r.cluster: (r.n, r.m, r.ss / r.n) for r in rows}
        centres = refined


def fit_centres(hist: DataFrame, k: int = 3, seed: int = 1) -> list[float]:
    """The fitted centres of ``fit_clusters``, in ascending order."""
    return fit_clusters(hist, k, seed)[0]


def fitted_clusters(hist: DataFrame, centres) -> DataFrame:
    """``(cluster, center, plays)`` for fitted centres over a value histogram."""
    sizes = _assigned(hist, centres).groupBy("cluster").agg(
        F.sum("weight").cast("long").alias("plays")
    )
    centre_rows = F.broadcast(_centres_frame(hist.sparkSession, centres))
    return centre_rows.join(sizes, on="cluster").select("cluster", "center", "plays")


def fit_rating_clusters(points: DataFrame, k: int = 3, seed: int = 1) -> DataFrame:
    """Fit ``k`` rating clusters and report ``(cluster, center, plays)``.

    The histogram is cached only while fitting; the k-row report is written
    to the checkpoint folder before the cache is released, so it does not
    depend on recomputing the histogram."""
    hist = value_histogram(points).persist()
    try:
        centres = fit_centres(hist, k, seed)
        shared_dir(points.sparkSession)
        return fitted_clusters(hist, centres).checkpoint(eager=True)
    finally:
        hist.unpersist()


def cluster_report(spark: SparkSession, points: DataFrame, k: int = 3, seed: int = 1) -> DataFrame:
    """Fit ``k`` clusters and report ``(cluster, center, plays, silhouette)``,
    the silhouette of the whole assignment repeated on every row."""
    hist = value_histogram(points).persist()
    try:
        centres, moments = fit_clusters(hist, k, seed)
        sil = silhouette_frame(hist, centres, moments).first()[0]
        report = fitted_clusters(hist, centres).withColumn("silhouette", F.lit(sil).cast("double"))
        shared_dir(spark)
        return report.checkpoint(eager=True)
    finally:
        hist.unpersist()


def k_sweep(spark: SparkSession, points: DataFrame, ks=(2, 3, 4, 5, 6), seed: int = 1) -> DataFrame:
    """For each ``k``: non-empty clusters, sum of squared distances and
    silhouette of the fitted assignment, to choose ``k``."""
    hist = value_histogram(points).persist()
    rows = []
    for k in ks:
        centres, moments = fit_clusters(hist, k, seed)
        # Each centre is its cluster's mean, so the squared error is the sum of
        # the clusters' count times variance.
        sse = sum(n * v for n, _, v in moments.values())
        sil = silhouette_frame(hist, centres, moments).first()[0]
        rows.append((k, len(centres), float(sse), sil))
    hist.unpersist()
    return spark.createDataFrame(rows, "k INT, clusters INT, sse DOUBLE, silhouette DOUBLE")
