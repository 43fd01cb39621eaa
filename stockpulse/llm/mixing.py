"""Mixing documents of several sources to target weights over the course of training.

A curriculum gives every source a weight that may change over training time. The
integral of a source's weight is its cumulative demand for tokens; inverting it tells
at what time the source's n-th token is due. Each document takes the time of its middle
token, and sorting by time gives the order of training.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.columns import count_words
from stockpulse.session import job_folder
from stockpulse.sources.tables import table_path

#: Weights dealt to the sources in turn.
WEIGHTS = (5.0, 2.0, 1.0)
#: Relative weight of a source at evenly spaced times from start to end, dealt in turn
#: with WEIGHTS: steady, fading, rising.
SCHEDULES = ((1.0, 1.0, 1.0), (1.5, 1.0, 0.5), (0.5, 1.0, 1.5))
SHARE, MOST = 1.5, 2.0
#: Parts into which each source's documents are dealt to sum up their sizes.
PARTS = 4096


def targets(docs: DataFrame, source: str, size: str, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``nth`` (by code point, null last,
    from 0) and ``target``, the tokens that the mix should take from it.

    The targets share ``share`` of all tokens by weight, but none exceeds ``most`` times
    its source's size; the excess goes to the others by weight. In the end each target is
    the smaller of its limit and its weight times one common level, so the sources are
    sorted by limit per weight and the level follows from running sums.
    """
    by_source = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    # one row per source: small enough for the windows below, which order all of them
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    every = Window.partitionBy()
    dealt = F.get(F.array(*map(F.lit, weights)), F.col("nth") % len(weights))
    by_limit = Window.orderBy("room", "nth")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        by_source.withColumn("nth", F.row_number().over(in_order) - 1)
        .withColumns({"weight": dealt, "limit": most * F.col("source_size")})
        .withColumns({"room": F.col("limit") / F.col("weight"), "total": share * F.sum("source_size").over(every)})
        .withColumn("level", level)
        # the first source whose room reaches the level sets it for itself and all behind it
        .withColumn("level", F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "nth", "level"))).over(every)["level"])
        .select("source", "source_size", "nth", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target"))
    )


def due(schedule: Sequence[float]) -> Callable[[Column], Column]:
    """The inverse of the integral of a source's weight, which runs straight between the
    schedule's evenly spaced points: the time, from 0 to 1, by which the source has given
    a share of its tokens."""
    areas = [(a + b) / 2 for a, b in zip(schedule, schedule[1:])]

    def time(share: Column) -> Column:
        out, end = F.lit(1.0), sum(areas)
        for i in range(len(areas) - 1, -1, -1):
            begin = end - areas[i]
            rest = F.greatest(share * sum(areas) - begin, F.lit(0.0))
            a, slope = schedule[i], schedule[i + 1] - schedule[i]
            # solves a * t + slope * t * t / 2 = rest, also without slope
            t = 2 * rest / (a + F.sqrt(F.greatest(a * a + 2 * slope * rest, F.lit(1e-30))))
            out = F.when(share * sum(areas) <= end, (i + F.least(t, F.lit(1.0))) / len(areas)).otherwise(out)
            end = begin
        return out

    return time


def plan_mix(docs: DataFrame, key: str, source: str, size: str, weights: Sequence[float] = WEIGHTS,
             schedules: Sequence[Sequence[float]] = SCHEDULES, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``positions``: the times from 0 to 1 at
    which the mix takes the document, one for each repeat, none if it isn't taken.

    A source's documents stand in the order of a hash of ``key``; the mix goes through them
    again and again until the target is reached. A document is taken while its middle token
    lies within the target, so what a source gives differs from its target by at most half a
    document. Documents of size 0 or null are taken as
    often as their place tells, but never if their source has nothing else. The result
    depends only on the rows, not on how they are spread. Columns of ``docs`` that are named
    like results are replaced.
    """
    results = ("source_size", "target", "positions")
    kept = [c for c in docs.columns if c not in results]
    tokens = F.coalesce(F.col(size), F.lit(0))
    placed = docs.select(*kept, tokens.alias("__size"), F.xxhash64(key).alias("__hash")).withColumn("__part", F.pmod(F.shiftright("__hash", 20), F.lit(PARTS)))
    sums = placed.groupBy(F.col(source).alias("__source"), F.col("__part").alias("__in")).agg(F.sum("__size").alias("n"))
    earlier = Window.partitionBy("__source").orderBy("__in").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("__source", "__in", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__offset"))
    goal = targets(placed, source, "__size", weights, share, most)
    offsets = offsets.join(F.broadcast(goal.withColumnRenamed("nth", "__nth")), F.col("__source").eqNullSafe(F.col("source"))).drop("source")
    within = Window.partitionBy(source, "__part").orderBy("__hash", key, "__size").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        placed.withColumn("__before", F.coalesce(F.sum("__size").over(within), F.lit(0)))
        .join(offsets, F.col(source).eqNullSafe(F.col("__source")) & (F.col("__part") == F.col("__in")))
        .withColumn("__middle", F.col("__offset") + F.col("__before") + F.col("__size") / 2)
    )
    time = F.lit(None)
    for i, schedule in enumerate(schedules):
        time = F.when(F.col("__nth") % len(schedules) == i, F.transform("__shares", due(schedule))).otherwise(time)
    rounds = F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1))
    shares = F.filter(
        F.transform(rounds, lambda k: F.try_divide(F.col("__middle") + k * F.col("source_size"), F.col("target"))), lambda s: s < 1
    )
    return found.withColumn("__shares", F.coalesce(shares, F.array().cast("array<double>"))).select(*kept, "source_size", "target", time.alias("positions"))


def mix(docs: DataFrame, key: str, source: str, size: str, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, sorted by
    ``position`` across the partitions. Options are those of ``plan_mix``."""
    planned = plan_mix(docs, key, source, size, **options)
    taken = planned.select(*[c for c in docs.columns if c != "position"], F.explode("positions").alias("position"))
    return taken.repartitionByRange("position", key).sortWithinPartitions("position", key)


def document_mix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What the mix takes from every document, and when.

    The mix itself, document ids in the order of training, is written to ``out_dir``; what
    was taken is counted there. Texts are read once, to measure them.
    """
    out = out_dir or job_folder(spark, "mix")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("row"))
    sized.write.parquet(f"{out}/sizes")
    sized = spark.read.parquet(f"{out}/sizes")
    mix(sized, "doc_id", "source", "size").write.parquet(f"{out}/order")
    taken = spark.read.parquet(f"{out}/order").groupBy("row").agg(
        F.sum("size").alias("taken"), F.sort_array(F.collect_list("position")).alias("positions")
    )
    goal = targets(sized, "source", "size").withColumnRenamed("source", "of")
    return (
        sized.join(taken, "row", "left")
        .join(F.broadcast(goal), F.col("source").eqNullSafe(F.col("of")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
            "source",
            F.coalesce("positions", F.array().cast("array<double>")).alias("positions"),
        )
    )
