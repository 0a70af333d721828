"""The search for greatest inner products against scoring all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from playlytics.operators import best_products


@pytest.mark.parametrize("band", [1 << 20, 900])
def test_best_items_of_each_query(spark, monkeypatch, band):
    monkeypatch.setattr(best_products, "FIRST", 16)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 250)
    rng = np.random.default_rng(7)
    items = rng.normal(size=(3000, 4)).astype(np.float32) * rng.uniform(0, 2, (3000, 1)).astype(np.float32)
    items[100:160] = items[100] * 4  # equal scores, among the best of many
    items[5], queries = 0, rng.normal(size=(700, 4)).astype(np.float32)
    queries[3] = 0
    excluded = [None if i % 3 else [int(x) for x in rng.integers(0, 3100, i % 50)] + list(range(100, 130)) for i in range(700)]
    excluded[9] = list(range(2998))
    schema = "id int, features array<float>"
    q = spark.createDataFrame([(i, v.tolist(), x) for i, (v, x) in enumerate(zip(queries, excluded))], schema + ", excluded array<int>")
    all_items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], schema)
    try:
        got = {r.id: [(b.id, b.score) for b in r.best] for r in best_products.best_products(q, all_items, 5, band).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    scores = (queries.astype(float) @ items.astype(float).T).astype(np.float32)
    assert len(got) == 700
    for i, row in enumerate(scores):
        left = np.setdiff1d(np.arange(3000), excluded[i] or [])
        best = left[np.lexsort([left, -row[left]])][:5]
        assert [x for x, _ in got[i]] == best.tolist()
        assert np.allclose([s for _, s in got[i]], row[best])


def test_few_pairs_are_scored():
    rng = np.random.default_rng(1)
    items = rng.normal(size=(100_000, 10)) + 2
    order = np.argsort(-np.linalg.norm(items, axis=1))
    items = items[order]
    read = []

    class Factors(np.ndarray):
        def __getitem__(self, key):
            read.append(key.stop - key.start)
            return np.asarray(self)[key]

    none = np.zeros(0, np.int64)
    queries = rng.normal(size=(100, 10)) / 3 + 1
    best_products._scan(queries, (np.arange(100_000), items.view(Factors), np.linalg.norm(items, axis=1)),
                        (none, none), (none, none, none), 5, -1.0)
    assert sum(read) < 10_000


def test_no_items_or_queries(spark):
    schema = "id int, features array<float>"
    q = spark.createDataFrame([(1, [1.0], None)], schema + ", excluded array<int>")
    items = spark.createDataFrame([(1, [1.0])], schema)
    assert [r.best for r in best_products.best_products(q, items.limit(0), 3).collect()] == [[]]
    assert best_products.best_products(q.limit(0), items, 3).count() == 0
