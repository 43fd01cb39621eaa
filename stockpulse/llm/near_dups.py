"""Near-duplicate documents by bottom-k sketches.

The distinct shingles of a text are hashed by one function and the ``k`` smallest
hashes are its sketch. Inverted lists of sketch values bring documents together, the
union of two sketches estimates their similarity, and whole shingle sets confirm it.

Two steps keep frequent passages and large groups of copies from producing all their
pairs. First, documents with equal sets are one. Second, linked documents share about
half of their sketches at least, so a list is needed only for the rarer half of a
sketch's values; ordinary documents that quote a much used passage are in no long list.
Within a list or a family, documents are compared in blocks, and each block gives only
the links that hold its members together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import words
from stockpulse.llm.graph import components
from stockpulse.llm.workers import tidy
from stockpulse.session import checkpoint_root
from stockpulse.sources.tables import table_path

SHINGLE, SIMILARITY = 5, 0.75
K = 64
#: Documents of a block, by sketch and by text; a task holds two blocks.
SKETCHES, TEXTS = 2048, 2048
#: Shingles that fill a block of texts, however few documents they come from.
BLOCK_SHINGLES = 1 << 19
_TOP = np.uint64(2**64 - 1)


def shingle_sets(column: pa.Array, n: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``n`` words, A to Z in lower case. A text
    of fewer words is one run; null and texts without words have none."""
    for _, _, data, bounds in words.slices(column):
        found = words.Words(data, bounds, lower=True)
        h = found.hashes()
        for i, j in zip(found.first[:-1], found.first[1:]):
            yield np.unique(words.join_hashes(h[i:j], min(n, j - i))) if j > i else h[:0]


def sketches(docs: DataFrame, key: str, text: str, n: int, k: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set`` (a 128-bit digest of the whole set) and ``sketch``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, least = [], [], []
            for s in shingle_sets(batch.column("text"), n):
                sizes.append(len(s))
                digests.append(np.array([words.mix(s + np.uint64(1)).sum(), words.mix(s ^ _TOP).sum()], np.uint64).tobytes())
                least.append(s[:k])
            flat = np.concatenate(least) if least else np.zeros(0, np.uint64)
            offsets = np.cumsum([0, *map(len, least)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "n_shingles": pa.array(sizes, pa.int64()), "set": pa.array(digests, pa.binary()),
                "sketch": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64))),
            })

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        tidy(sketch), "id long, n_shingles long, set binary, sketch array<long>"
    )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows of equal ``tile``, which may run over several batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch.column("tile").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
        for i, j in zip(cuts, cuts[1:]):
            if j == i:
                continue
            if held and held[-1].column("tile")[0].as_py() != tile[i]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(i, j - i))
    if held:
        yield pa.Table.from_batches(held)


def _spanning(n: int, like) -> tuple[list[int], list[int]]:
    """Links that connect what ``like(i)``, the rows similar to row ``i`` among given ones, connects."""
    left, a, b = np.arange(n), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = like(i, left)
            a += [i] * int(hit.sum())
            b += left[hit].tolist()
            queue += left[hit].tolist()
            left = left[~hit]
    return a, b


def _links(tiled: DataFrame, compare) -> DataFrame:
    """Edges that ``compare`` (a table of one tile to row numbers a, b) finds in each tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            ids = table.column("id").to_numpy()
            a, b = compare(table)
            if a:
                yield pa.RecordBatch.from_pydict({"a": pa.array(ids[a]), "b": pa.array(ids[b])})

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(tidy(run), "a long, b long")


def _tiles(members: DataFrame, group: str, share: Column) -> DataFrame:
    """``id`` and ``tile``: groups of up to two blocks are a tile; larger ones are cut into
    blocks and every two blocks make a tile. ``share`` is the part of a block that a member fills."""
    sizes = members.groupBy(group).agg(F.count("id").alias("n"), F.sum(share).alias("blocks")).where("n > 1")
    parts = F.when(F.col("blocks") <= 2, 1).otherwise(F.ceil("blocks")).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: (j != F.col("own")) | (F.col("parts") == 1))
    return (
        members.join(sizes.select(group, parts.alias("parts")), group).withColumn("own", own)
        .select("id", group, "own", F.explode(others).alias("other"))
        .select("id", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    )


def _sketch_links(table: pa.Table, k: int, similarity: float, slack: float) -> tuple[list[int], list[int]]:
    column = table.column("sketch").combine_chunks()
    lists = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    s = np.full((len(sizes), k), _TOP)
    s[np.arange(k) < sizes[:, None]] = lists.flatten().to_numpy().view(np.uint64)
    column_of = np.arange(k)

    def like(i: int, rows: np.ndarray) -> np.ndarray:
        mine, other = s[i, : sizes[i]], s[rows]
        at = np.minimum(np.searchsorted(mine, other), sizes[i] - 1)
        common = (mine[at] == other) & (column_of < sizes[rows][:, None])
        shared = common.cumsum(1)
        # the place of a common value in the union of both sketches
        kept = (common & (column_of + at - (shared - 1) < k)).sum(1)
        union = sizes[i] + sizes[rows] - shared[:, -1]
        whole = (sizes[i] < k) & (sizes[rows] < k)
        return np.where(whole, shared[:, -1] >= similarity * union, kept >= (similarity - slack) * np.minimum(union, k))

    return _spanning(len(sizes), like)


def _exact_links(table: pa.Table, n: int, percent: int) -> tuple[list[int], list[int]]:
    column = table.column("text").combine_chunks()
    sets = list(shingle_sets(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column, n))
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mark = np.zeros(codes.max() + 1, np.int64)

    def like(i: int, rows: np.ndarray) -> np.ndarray:
        mine = codes[starts[i] : starts[i] + sizes[i]]
        mark[mine] = 1
        both = np.add.reduceat(mark[codes], starts)[rows]
        mark[mine] = 0
        return 100 * both >= percent * (sizes[i] + sizes[rows] - both)

    return _spanning(len(sizes), like)


def near_duplicates(docs: DataFrame, key: str, text: str = "text", similarity: float = SIMILARITY, n: int = SHINGLE, k: int = K) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles`` and ``component``, the smallest key
    of the documents it is linked with, directly or through others.

    Documents are linked if their sets of ``n``-word shingles have a Jaccard similarity of at
    least ``similarity``, in whole hundredths. The sketch filter sits four and a half standard
    deviations below it, so that it misses about one link of the least similarity in 100,000.
    ``key`` must be an integer. Texts that are null or have no words are linked with nothing;
    rows without a key take no part and have a null component. Rows of one key count as one
    document. Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    slack = 4.5 * math.sqrt(similarity * (1 - similarity) / k)
    every = sketches(docs, key, text, n, k).checkpoint(eager=True)
    sets = every.where("n_shingles > 0 and id is not null").groupBy("set").agg(
        F.min("id").alias("id"), F.any_value("sketch").alias("sketch"), F.any_value("n_shingles").alias("n_shingles")
    )
    sets = sets.checkpoint(eager=True)

    # lists of the rarer values of each sketch, as many as leave no room for a missed link
    values = sets.select("id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("id").alias("docs")).where("docs > 1")
    needed = F.col("size") - F.floor((similarity - slack) * F.col("size")) + 1
    rarest = values.join(shared, "value").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("docs", "value"))).alias("in_lists"))
    alone = F.col("size") - F.size("in_lists")
    posts = rarest.select("id", F.explode(F.slice("in_lists", F.lit(1), F.greatest(needed - alone, F.lit(0)).cast("int"))["value"]).alias("value"))
    posts = posts.checkpoint(eager=True)
    # of lists with the same members one is enough
    lists = posts.groupBy("value").agg(F.count("id").alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members")).where("n > 1")
    lists = lists.groupBy("n", "members").agg(F.min("value").alias("value")).select("value")
    tiled = _tiles(posts.join(lists, "value", "left_semi"), "value", F.lit(1 / SKETCHES)).join(sets.select("id", "sketch"), "id")
    families = components(_links(tiled, lambda t: _sketch_links(t, k, similarity, slack)))

    members = families.select(F.col("node").alias("id"), "component").join(sets.select("id", "n_shingles"), "id")
    tiled = _tiles(members, "component", 1 / F.lit(TEXTS) + F.col("n_shingles") / BLOCK_SHINGLES)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where(F.length("text") > 0)
    groups = components(_links(tiled.join(texts, "id"), lambda t: _exact_links(t, n, round(100 * similarity))))

    found = sets.select("set", "id").join(groups, F.col("id") == F.col("node"), "left").select("set", F.coalesce("component", "id").alias("component"))
    return every.join(found, "set", "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the smallest doc_id of a group is kept."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates(docs, "doc_id").select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept")
    )
