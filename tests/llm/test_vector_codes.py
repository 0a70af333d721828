"""Vector codes against a plain version that compares all parts with all entries."""

from __future__ import annotations

import numpy as np
import pytest

from playlytics.llm import vector_codes


def by_hand(vectors, parts, entries, rounds):
    points = np.array(vectors, np.int64).reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    books = points[:, :entries].copy()
    for i in range(rounds + 1):
        distances = ((points[:, :, None] - books[:, None]) ** 2).sum(3)
        codes = distances.argmin(2)
        if i < rounds:
            for part, entry in np.ndindex(books.shape[:2]):
                mine = points[part][codes[part] == entry]
                if len(mine):
                    books[part, entry] = mine.sum(0) // len(mine)
    return codes.T.tolist(), distances.min(2).sum(0).tolist(), books


@pytest.mark.parametrize("count,entries", [(3000, 16), (700, 5), (9, 16)])
def test_codes_equal_the_plain_version(spark, monkeypatch, count, entries):
    monkeypatch.setattr(vector_codes, "BLOCK", 500)
    rng = np.random.default_rng(count)
    centres = rng.integers(-900, 900, (40, 12))
    vectors = centres[rng.integers(0, 40, count)] + rng.integers(-60, 60, (count, 12)) // 20 * 20
    vectors[count // 2 :: 3] = vectors[1]  # one vector that very many rows share
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist())]
    odd = [(count, None, "x"), (count + 1, [1, None] * 6, "x"), (count + 2, [7], "x"), (count + 3, [], "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, `a.b` string").repartition(4)
    coded, books = vector_codes.compress(df, parts=4, entries=entries)
    got = {r.vec_id: (r.codes, r.error) for r in coded.collect()}
    codes, errors, want = by_hand(vectors, 4, entries, 6)
    assert (books == want).all()
    assert got == {i: (c, e) for i, (c, e) in enumerate(zip(codes, errors))}


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, vector array<long>")
    coded, books = vector_codes.compress(df)
    assert coded.count() == 0 and books.size == 0


def test_embeddings_with_odd_rows(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").toPandas()
    kept = table[[v is not None and bool(np.isfinite(v).all()) for v in table.embedding]].sort_values("vec_id")
    vectors = np.floor(np.stack(kept.embedding).astype(float) * 4096).astype(np.int64)
    codes, errors, _ = by_hand(vectors, 8, 16, 6)
    label = [None if np.isnan(x) else int(x) for x in kept.label]
    of_label = {x: sum(e for e, y in zip(errors, label) if y == x) for x in set(label)}
    want = {i: ("".join(f"{c:02x}" for c in code), e, of_label[x]) for i, code, e, x in zip(kept.vec_id, codes, errors, label)}
    rows = vector_codes.compressed_embeddings(spark, odd_dir).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in rows} == want and len(rows) == len(want)
