"""Vector codes against a direct computation of the same rounds."""

from __future__ import annotations

import numpy as np
import pytest

from triplestack.llm import vector_codes


def direct(ids, vectors, n_parts, n_entries, rounds):
    """(codes, errors, codebooks), comparing every part with every entry."""
    parts = vectors.reshape(len(vectors), n_parts, -1)
    books = parts[np.argsort(ids, kind="stable")[:n_entries]].transpose(1, 0, 2).copy()

    def nearest():
        far = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        return far.argmin(axis=2), far.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = nearest()
        for part in range(n_parts):
            for entry in range(books.shape[1]):
                own = parts[codes[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(axis=0) // len(own)
    return *nearest(), books


@pytest.mark.parametrize("kind", ["clusters", "spread", "ties", "few"])
def test_codes_equal_a_direct_computation(spark, kind):
    random = np.random.default_rng(5)
    n = 9 if kind == "few" else 6000
    vectors = random.integers(-2000, 2000, (n, 24))
    if kind == "clusters":
        vectors = vectors[random.integers(0, 20, n)] + random.integers(-9, 9, (n, 24))
    if kind == "ties":
        vectors = random.integers(-2, 2, (n, 24))
        vectors[100:3000] = vectors[100]
    ids = random.permutation(n)
    table = spark.createDataFrame([(int(i), "x", v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, code string, vector array<long>")
    found, books = vector_codes.compress_vectors(table.repartition(3), n_parts=4, n_entries=16, rounds=3)
    codes, errors, want = direct(ids, vectors, 4, 16, 3)
    assert np.array_equal(books, want)
    assert {r["vec_id"]: (tuple(r["code"]), r["error"]) for r in found.collect()} == {
        int(i): (tuple(c.tolist()), e) for i, c, e in zip(ids, codes, errors)
    }


def test_odd_vectors(spark):
    rows = [(1, [1, 2, 3, 4]), (1, [1, 2, 3, 4]), (None, [5, 6, 7, 8]), (2, None), (3, []), (4, [1, None, 2, 3]), (5, [1, 2]), (6, [1, 2, 3])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found, books = vector_codes.compress_vectors(table, n_parts=2)
    assert sorted((r["vec_id"] or 0, tuple(r["code"]), r["error"]) for r in found.collect()) == [
        (0, (2, 2), 0), (1, (0, 0), 0), (1, (0, 0), 0),
    ]
    assert books.shape == (2, 3, 2)
    none, _ = vector_codes.compress_vectors(table.limit(0))
    assert none.columns == ["vec_id", "code", "error"] and none.count() == 0
    huge = spark.createDataFrame([(1, [2**40] * 8)], "vec_id long, vector array<long>")
    with pytest.raises(Exception, match="too large"):
        vector_codes.compress_vectors(huge)[0].collect()
