import hashlib

import numpy as np
import pytest
from pyspark.sql import types as T

from stockpulse.llm import vector_codes

VECTORS = T.StructType().add("vec_id", "long").add("embedding", T.ArrayType(T.FloatType())).add("label", "integer")


def brute_force(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [int(np.floor(4096 * np.float64(np.float32(x)))) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    parts = [[v[p * width : (p + 1) * width] for _, v, _ in kept] for p in range(8)]
    books = [[list(x) for x in part[:16]] for part in parts]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(6):
        for part, book in zip(parts, books):
            taken = [nearest(x, book)[1] for x in part]
            for k in set(taken):
                mine = [x for x, t in zip(part, taken) if t == k]
                book[k] = [sum(c) // len(mine) for c in zip(*mine)]
    found = [[nearest(x, book) for x in part] for part, book in zip(parts, books)]
    errors = [sum(f[i][0] for f in found) for i in range(len(kept))]
    labels = {label: sum(e for e, r in zip(errors, kept) if r[2] == label) for _, _, label in kept}
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return {r[0]: ("".join(f"{f[i][1]:02x}" for f in found), errors[i], labels[r[2]], digest) for i, r in enumerate(kept)}


def compress(spark, rows, folder):
    spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], k) for i, v, k in rows], VECTORS).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    out = vector_codes.compressed_embeddings(spark, str(folder))
    assert out.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    return {r.vec_id: tuple(r)[1:] for r in out.collect()}


def test_equals_brute_force_with_odd_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i * 3, v, [None, 1, 2][i % 3]) for i, v in enumerate(rng.normal(size=(300, 16)).round(1).tolist())]
    rows += [(5 + i * 3, rows[7][1], 1) for i in range(200)]  # copies
    rows += [(1, None, 1), (2, [None] * 16, 1), (4, [float("nan")] + [0.0] * 15, 1), (7, [float("-inf")] * 16, None), (10_000, [0.0] * 16, None)]
    assert compress(spark, rows, tmp_path) == brute_force(rows)


def test_fewer_vectors_than_entries(spark, tmp_path):
    rows = [(i, [i % 2] * 8, None) for i in range(5)]
    assert compress(spark, rows, tmp_path / "few") == brute_force(rows)
    assert compress(spark, [], tmp_path / "none") == {} and compress(spark, [(1, None, 3)], tmp_path / "null") == {}


def test_trie_shares_long_beginnings():
    rng = np.random.default_rng(8)
    for top in (2, 3, 50):
        leaves = np.unique(rng.integers(-top, top, (4000, 6)), axis=0)
        book = rng.integers(-top, top, (16, 6))
        assert (vector_codes.entry_distances(leaves, book) == ((leaves[:, None] - book) ** 2).sum(2)).all()


def test_uneven_and_huge_vectors_are_named(spark, tmp_path):
    for n, rows in enumerate(([(1, [1] * 8, 0), (2, [1] * 16, 0)], [(1, [1] * 9, 0)], [(1, [-1e30] * 8, 0)])):
        with pytest.raises(ValueError, match="length|too large"):
            compress(spark, rows, tmp_path / str(n))
