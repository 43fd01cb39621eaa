"""Document fingerprints by winnowing, with DataFrame functions only.

Runs of ``gram`` words are hashed; of every ``window`` consecutive hashes the
smallest is kept, the rightmost if several are equal, with its position. Two texts
that share ``gram + window - 1`` consecutive words share at least one hash of their
fingerprints, and shared runs shorter than ``gram`` never count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.columns import let, words
from stockpulse.sources.tables import table_path

GRAM, WINDOW = 3, 12
#: A kept hash and its position share one long, so that the smallest long is the
#: smallest hash and, among equals, the rightmost: 32 bits of hash over 31 bits that
#: fall as the position rises.
_POSITIONS = 1 << 31


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Kept hashes of a text as ``array<struct<hash: bigint, position: int>>``, in order
    of their position (the first word is 0).

    A text of fewer than ``gram`` words is hashed as one run; null and texts without
    words give an empty array.
    """

    def hashed(ws: Column) -> Column:
        last = F.greatest(F.size(ws) - gram + 1, F.lit(1))
        return F.transform(
            F.sequence(F.lit(1), last),
            lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(ws, i, gram)), 32) * _POSITIONS + (_POSITIONS - i),
        )

    def least(keys: Column) -> Column:
        last = F.greatest(F.size(keys) - window + 1, F.lit(1))
        return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice(keys, i, window))))

    def unpack(key: Column) -> Column:
        return F.struct(
            F.shiftright(key, 31).alias("hash"), (_POSITIONS - 1 - key.bitwiseAND(_POSITIONS - 1)).cast("int").alias("position")
        )

    none = F.array().cast("array<struct<hash: bigint, position: int>>")
    return let(words(text), lambda ws: F.when(F.size(ws) == 0, none).otherwise(F.transform(let(hashed(ws), least), unpack)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes in either fingerprint that are in both; 1 for two empty ones."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def with_next(docs: DataFrame, key: str, columns: list[str], parts: int | None = None) -> DataFrame:
    """Each row with ``next``: a struct of ``columns`` of the row that follows by
    ascending ``key``; after the last comes the first.

    Rows are cut into ranges of the key and each range is numbered in a task of its own.
    The first row of each range is also sent to the range before it, so that no range has
    to look into another. Null keys come first; rows of equal keys are ordered by
    ``columns``. An empty table gives an empty table.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    keyed = docs.withColumn("__key", F.coalesce(F.col(key).cast("long"), F.lit(lowest)))
    cuts = keyed.agg(F.percentile_approx("__key", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    cuts = sorted(set(cuts or [lowest]))
    bounds = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    halves = F.array(*[F.lit(1 << i) for i in range(len(cuts).bit_length() - 1, -1, -1)])
    # how many cuts lie at or below the key, by bisection
    part = F.aggregate(
        halves, F.lit(0),
        lambda at, step: F.when(at + step > len(cuts), at).when(F.get(bounds, at + step - 1) <= F.col("__key"), at + step).otherwise(at),
    )
    keyed = keyed.withColumn("__part", part)
    firsts = {r[0]: r[1] for r in keyed.groupBy("__part").agg(F.min("__key")).collect()}
    used = sorted(firsts)
    before = {p: used[i - 1] for i, p in enumerate(used)}
    every = range(len(cuts) + 1)
    first_of = F.split(F.lit(",".join(str(firsts.get(p, lowest)) for p in every)), ",").cast("array<bigint>")
    before_of = F.split(F.lit(",".join(str(before.get(p, 0)) for p in every)), ",").cast("array<int>")
    here = F.struct(F.col("__part").alias("part"), F.lit(0).alias("guest"))
    there = F.struct(F.get(before_of, F.col("__part")).alias("part"), F.lit(1).alias("guest"))
    places = F.when(F.get(first_of, F.col("__part")) == F.col("__key"), F.array(here, there)).otherwise(F.array(here))
    placed = keyed.withColumn("__at", F.explode(places)).withColumns({"__part": F.col("__at.part"), "__guest": F.col("__at.guest")})
    order = Window.partitionBy("__part").orderBy("__guest", "__key", *columns)
    return (
        placed.withColumn("next", F.lead(F.struct(*columns)).over(order))
        .where(F.col("__guest") == 0)
        .select(*[c for c in docs.columns if c != "next"], "next")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how far it stays the same when the last
    quarter of the text is overwritten with the beginning of the next document; the
    likeness to the next document itself shows what unrelated texts have in common."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next(docs.withColumn("hashes", winnow(F.col("text"))["hash"]), "doc_id", ["text", "hashes"])
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - quarter), F.substring(F.col("next.text"), F.lit(1), quarter))
    found = marked.select("doc_id", n.cast("long").alias("n_chars"), "hashes", F.col("next.hashes").alias("following"), edited.alias("edited"))

    def digest(hashes: Column) -> Column:
        return F.sha2(F.array_join(hashes.cast("array<string>"), ","), 256)

    both = F.struct(F.col("edited"), winnow(F.col("edited"))["hash"].alias("hashes"))
    result = let(both, lambda e: F.struct(
        F.sha2(e["edited"], 256).alias("edited_sha256"),
        digest(F.col("hashes")).alias("fingerprint"),
        digest(e["hashes"]).alias("edited_fingerprint"),
        likeness(F.col("hashes"), e["hashes"]).alias("near_edited"),
        likeness(F.col("hashes"), F.col("following")).alias("near_next"),
    ))
    return found.select("doc_id", "n_chars", result.alias("r")).select("doc_id", "n_chars", "r.*")
