import numpy as np
from pyspark.sql import types as T

from stockpulse.llm.neighbours import nearest

VECTORS = T.StructType().add("id", "long").add("v", T.ArrayType(T.FloatType())).add("rank", "string")


def search(spark, rows, **options):
    vectors = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "clash") for i, v in rows], VECTORS)
    found = {}
    for r in nearest(vectors, vectors.where("id % 20 = 0"), "id", "v", **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return found


def test_recall_against_all_vectors(spark):
    rng = np.random.default_rng(1)
    plain = rng.normal(size=(6000, 32)).astype(np.float32)
    groups = rng.normal(size=(60, 32)).repeat(50, axis=0) + 0.3 * rng.normal(size=(3000, 32))
    for data in (plain, (groups * rng.lognormal(size=(3000, 1))).astype(np.float32)):
        found = search(spark, list(enumerate(data.tolist())), shard=2500, block=70)
        exact = data.astype(np.float64)
        hits = []
        assert sorted(found) == list(range(0, len(data), 20))
        for q, got in found.items():
            scores = exact @ exact[q]
            scores[q] = -np.inf
            hits.append(len({i for _, i, _ in got} & set(np.argsort(-scores)[:20].tolist())) / 20)
            assert [r for r, _, _ in got] == list(range(1, 21))
            assert [s for _, _, s in got] == sorted((s for _, _, s in got), reverse=True)
            assert all(abs(s - scores[i]) < 1e-9 for _, i, s in got)
        assert np.mean(hits) >= 0.9


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1, 0]), (3, [2, 0]), (1, [2, 0]), (5, [9, 0]), (5, [9, 0]), (2, [0, 0]), (4, None), (6, [nan, 1]), (7, [inf, 1]), (8, [None, 1]),
            (9, []), (10, [1, 2, 3]), (None, [5, 5]), (20, [0, 0]), (40, [-1, 0])]
    found = search(spark, rows)
    assert found == {0: [(1, 5, 9.0), (2, 1, 2.0), (3, 3, 2.0), (4, 40, -1.0)], 40: [(1, 0, -1.0), (2, 1, -2.0), (3, 3, -2.0), (4, 5, -9.0)]}
    assert search(spark, []) == {}
    # many equal vectors
    same = search(spark, [(i, [1, 1]) for i in range(300)])
    assert [i for _, i, _ in same[0]] == list(range(1, 21))
