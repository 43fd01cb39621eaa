"""Vectors compressed to short codes: each part of a vector becomes the number of its
nearest codebook entry.

Distances come from a trie over the distinct parts in lexicographic order. Its depth-first
traversal carries one vector of distances to all entries and adds one dimension a step, so
parts share the work of their common beginnings. A leaf takes the least distance, and adds
its part, as often as it occurs, to the entry's sum.

Components are whole numbers, so every sum is exact and the codebooks do not depend on how
the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.session import checkpoint_root
from stockpulse.sources.tables import table_path

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Vectors whose parts share a trie.
BLOCK = 16_384
#: Branches of so few leaves are finished at once: a shared step would cost more than it saves.
FEW = 64


def entry_distances(leaves: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of distinct parts, in lexicographic order, to every entry of a codebook."""
    n, width = leaves.shape
    out = np.zeros((n, len(book)), np.int64)
    stack = [(0, n, 0, np.zeros(len(book), np.int64))] if n and width else []
    while stack:
        low, high, depth, above = stack.pop()
        column = leaves[low:high, depth]
        starts = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
        sizes = np.diff(np.append(starts, high - low))
        here = above + (column[starts, None] - book[:, depth]) ** 2
        few = (sizes <= FEW) | (depth == width - 1)
        rows = low + np.flatnonzero(np.repeat(few, sizes))
        total = np.repeat(here[few], sizes[few], axis=0)
        for d in range(depth + 1, width):
            total += (leaves[rows, d, None] - book[:, d]) ** 2
        out[rows] = total
        for branch in np.flatnonzero(~few)[::-1]:
            start = low + starts[branch]
            stack.append((start, start + sizes[branch], depth + 1, here[branch]))
    return out


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each part its entry (ties to the smaller number) and squared distance; for each
    entry how many parts it got, and their sum."""
    order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
    ordered = parts[order]
    first = np.ones(len(parts), bool)
    first[1:] = (ordered[1:] != ordered[:-1]).any(1)
    leaf = np.cumsum(first) - 1
    leaves, weights = ordered[first], np.bincount(leaf, minlength=first.sum())
    distances = entry_distances(leaves, book)
    entry = distances.argmin(1)
    counts, sums = np.zeros(len(book), np.int64), np.zeros_like(book)
    np.add.at(counts, entry, weights)
    np.add.at(sums, entry, leaves * weights[:, None])
    entries, least = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    entries[order], least[order] = entry[leaf], distances.min(1)[leaf]
    return entries, least, counts, sums


def _blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK) -> Iterator[pa.Table]:
    """Arrow batches put together to blocks of about ``size`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= size:
            yield pa.Table.from_batches(held)
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """``id``, ``whole`` (components as whole numbers, rounded down after scaling) and the
    other columns; rows whose vector is null or has a null or non-finite component are left out."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    others = [F.col(c) for c in vectors.columns if c not in (key, vector, "id", "whole")]
    return vectors.where(finite).select(F.col(key).alias("id"), F.transform(v, lambda x: F.floor(x * scale)).alias("whole"), *others)


def train(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of ``whole_vectors``, as an array of part, entry and position in the part.

    They start with the parts of the vectors of the ``entries`` smallest ids (all, if there
    are fewer) and move to the mean of their parts, rounded down, in each round. Only sums
    per entry reach the driver. A vector whose length differs from the first one's, or does
    not divide into ``parts``, is an error, and so are components too large to square and
    add up exactly.
    """
    first = [r.whole for r in whole.orderBy("id", "whole").limit(entries).select("whole").collect()]
    width = len(first[0]) // parts if first else 0
    facts = whole.agg(
        F.coalesce(F.bool_or(F.size("whole") != width * parts), F.lit(False)).alias("uneven"),
        F.max(F.greatest(F.array_max("whole"), -1 - F.array_min("whole"))).alias("largest"),
    ).first()
    if facts.uneven:
        raise ValueError(f"vectors must all have the same length, a multiple of {parts}")
    if (2 * (facts.largest or 0) + 2) ** 2 * max(1, width * parts) >= 1 << 63:
        raise ValueError(f"components up to {facts.largest} are too large for exact distances")
    books = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for block in _blocks(batches):
                vectors = _matrix(block["whole"])
                for p, book in enumerate(books):
                    _, _, n, total = nearest_entries(vectors[:, p * width : (p + 1) * width], book)
                    counts[p] += n
                    totals[p] += total
            used = np.flatnonzero(counts)
            rows = np.column_stack([counts.reshape(-1, 1), totals.reshape(counts.size, width)])[used]
            yield pa.record_batch({"entry": used, "sums": list(rows)}, schema=pa.schema([("entry", pa.int64()), ("sums", pa.list_(pa.int64()))]))

        added = whole.select("whole").mapInArrow(sums, "entry long, sums array<long>")
        # a count and the sum of each component; one row per entry and component in all
        totals = added.select("entry", F.posexplode("sums").alias("place", "n")).groupBy("entry", "place").agg(F.sum("n").alias("n"))
        found = np.zeros((books.shape[0] * books.shape[1], width + 1), np.int64)
        for r in totals.collect():
            found[r.entry, r.place] = r.n
        used = found[:, 0] > 0
        books = books.reshape(-1, width)
        books[used] = found[used, 1:] // found[used, :1]
        books = books.reshape(parts, -1, width)
    return books


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``whole_vectors`` with ``codes``, the entry of each part, and ``error``, the squared
    distance to the vector that these entries make up. They replace columns of these names."""
    whole = whole.drop("codes", "error")
    schema = whole.drop("whole").schema.add("codes", T.ArrayType(T.IntegerType())).add("error", "long")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            vectors = _matrix(block["whole"])
            found = [nearest_entries(x, b)[:2] for x, b in zip(np.split(vectors, len(books), axis=1), books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * len(books), codes.ravel())
            out = block.drop_columns("whole").append_column("codes", lists)
            yield from out.append_column("error", pa.array(sum(d for _, d in found))).to_batches()

    return whole.mapInArrow(coded, schema)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the summed error of its label, and a digest of
    the codebooks."""
    checkpoint_root(spark)
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    whole = whole_vectors(vectors.select("vec_id", "embedding", "label"), "vec_id", "embedding")
    books = train(whole)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = encode(whole, books).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
