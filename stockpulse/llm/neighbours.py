"""Nearest neighbours by largest inner product, from a forest of hash prefixes.

Each tree gives every vector a long string of bits, one for the side of a random
hyperplane that it lies on, and keeps the strings sorted. A query descends to the
vectors that share its longest prefix; if all trees together hold too few, it ascends
in all of them at once to the next shorter prefix. The candidates are scored exactly.

The vectors are dealt into shards, each with a forest of its own, and queries visit the
shards in blocks, so a task holds one shard and one block whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.sources.tables import table_path

TREES, BITS = 16, 32
#: Share of a band's vectors that the prefixes of a query must reach, counted once a tree.
#: Vectors without structure need this many for a recall of 0.9.
REACH = 1.25
#: Vectors of a shard and queries of a block.
SHARD, BLOCK = 65_536, 16_384


class PrefixForest:
    """Sorted hash strings of vectors of similar length.

    Vectors are put on the unit sphere with one more coordinate that fills up their length;
    the angle to a query then falls as the inner product rises.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 0, trees: int = TREES, bits: int = BITS):
        norms = np.linalg.norm(vectors, axis=1)
        self.most = norms.max()
        fill = np.sqrt(np.maximum(0, 1 - (norms / self.most) ** 2))
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1] + 1, bits))
        self.bits = bits
        strings = self._strings(np.column_stack([vectors / self.most, fill]))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, points: np.ndarray) -> np.ndarray:
        places = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        return np.stack([((points @ p) > 0) @ places for p in self.planes])

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """Rows near each query: those of the longest prefixes that hold ``least`` rows over
        all trees, or every row."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        strings = self._strings(np.column_stack([unit, np.zeros(len(unit))]))
        low = np.empty((self.bits + 1, *strings.shape), np.int64)
        high = np.empty_like(low)
        for cut in range(self.bits + 1):  # the number of bits left out
            for t, s in enumerate(strings):
                prefix = s >> cut << cut
                low[cut, t] = np.searchsorted(self.sorted[t], prefix)
                high[cut, t] = np.searchsorted(self.sorted[t], prefix + (1 << cut))
        enough = (high - low).sum(1) >= least
        enough[-1] = True
        cut = enough.argmax(0)
        for q, c in enumerate(cut):
            found = np.zeros(self.order.shape[1], bool)
            for t in range(len(self.order)):
                found[self.order[t, low[c, t, q] : high[c, t, q]]] = True
            yield np.flatnonzero(found)


def _search(shard: pd.DataFrame, block: pd.DataFrame, k: int, reach: float) -> pd.DataFrame:
    """The ``k`` nearest of a shard for each query of a block."""
    ids, vectors = shard["id"].to_numpy(), np.stack(shard["vector"].to_numpy()).astype(np.float64)
    asked, queries = block["id"].to_numpy(), np.stack(block["vector"].to_numpy()).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    # a forest for each band of lengths within a factor of two: one very long vector would
    # otherwise press all others into one corner of the sphere
    band = np.floor(np.log2(norms) + 0.5)
    best: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in asked]
    for b in np.unique(band):
        rows = np.flatnonzero(band == b)
        forest = PrefixForest(vectors[rows])
        own, own_ids = vectors[rows], ids[rows]
        small = own.astype(np.float32)
        for q, near in enumerate(forest.candidates(queries, max(int(reach * len(rows)), 4 * (k + 1)))):
            near = near[own_ids[near] != asked[q]]
            rough = small[near] @ queries[q].astype(np.float32)
            if len(near) > k:
                edge = np.partition(rough, len(rough) - k)[len(rough) - k]
                near = near[rough >= edge - 1e-5 * (1 + forest.most * np.linalg.norm(queries[q]))]
            best[q].append(((own[near] * queries[q]).sum(1), own_ids[near]))
    out = []
    for q, parts in enumerate(best):
        score, found = (np.concatenate(x) for x in zip(*parts))
        top = np.lexsort((found, -score))[:k]
        out.append(pd.DataFrame({"query_id": asked[q], "vec_id": found[top], "score": score[top]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 20, reach: float = REACH,
            shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` vectors of the largest inner
    product found for each query, ties to the smaller id; fewer if there are fewer.

    Vectors of the query's own ``key``, an integer, are no candidates. Rows without a key, and
    vectors that are null, zero or hold a null, infinite or undefined component take no part;
    neither do candidates of another number of components. A repeated row counts once. Scores are
    exact, in double precision; ``reach`` trades recall for work.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<double>")
        good = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(v, lambda x: x != 0)
        return df.select(F.col(key).cast("long").alias("id"), v.alias("vector")).where(F.col("id").isNotNull() & good).distinct()

    vectors, queries = usable(vectors), usable(queries)
    n, asked = vectors.count(), queries.count()
    # at least a few shards, so that small tables are searched in parallel too
    shards = max(-(-n // shard), min(vectors.sparkSession.sparkContext.defaultParallelism, -(-n // 4096)))
    blocks = max(1, -(-asked // block))
    every = lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    dealt = lambda m: F.pmod(F.xxhash64("id"), F.lit(m)).cast("int")
    held = vectors.select("*", F.size("vector").alias("size"), dealt(max(1, shards)).alias("shard"), every(blocks).alias("block"))
    sent = queries.select("*", F.size("vector").alias("size"), every(max(1, shards)).alias("shard"), dealt(blocks).alias("block"))
    cell = ["size", "shard", "block"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search(left, right, k, reach)

    found = held.groupBy(*cell).cogroup(sent.groupBy(*cell)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), "vec_id", "embedding")
