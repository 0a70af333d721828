"""Top-n per key and top-n with ties against plain Python rankings."""

from __future__ import annotations

from pyspark.sql import functions as F

from playlytics.operators.ranking import numbered, top_n_per_key, top_with_ties


def test_top_n_per_key_matches_a_full_ranking(spark):
    # Made-up scores: one key with many rows, several small keys, and ties.
    rows = [(1, i, float(i % 37)) for i in range(2000)] + [(k, i, float(i)) for k in (2, 3) for i in range(3)]
    df = spark.createDataFrame(rows, "k int, item int, score double")
    got = sorted(
        (r.k, r.rank, r.item)
        for r in top_n_per_key(df, "k", [F.col("score").desc(), F.col("item").asc()], 5, by="item", buckets=8).collect()
    )
    expect = []
    for k in (1, 2, 3):
        items = sorted(((-s, i) for kk, i, s in rows if kk == k))[:5]
        expect += [(k, r + 1, i) for r, (_, i) in enumerate(items)]
    assert got == sorted(expect)


def test_top_with_ties_counts_strictly_greater(spark):
    # Made-up averages with a tie at the cut and NaN ranking first.
    rows = [(1, float("nan")), (2, 9.0), (3, 8.0), (4, 8.0), (5, 7.0), (6, None)]
    df = spark.createDataFrame(rows, "u int, v double")
    got = sorted((r.u, r.rank) for r in top_with_ties(df, "v", 3).collect())
    assert got == [(1, 1), (2, 2), (3, 3), (4, 3)]


def test_numbers_follow_the_order_of_values(spark):
    values = [(x * 10**12,) for x in range(-500, 500)] * 2
    df = spark.createDataFrame(values, "id long").repartition(7)
    got = numbered(df, "id").collect()
    assert sorted((r.id, r.number) for r in got) == [(x * 10**12, x + 500) for x in range(-500, 500)]
