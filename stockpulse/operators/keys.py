"""Dense surrogate keys 1..n in a given order, computed in parallel.

A ``row_number()`` over a window without partitioning pulls every row into
one task. Here the rows are range-partitioned and sorted on the ordering
columns, each row is tagged with its partition and its position inside it,
and the tagged rows are checkpointed so both passes below see the same
partitioning. Per-partition counts (one row per partition, a bound known in
advance) give each partition's starting offset, which is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import checkpoint_root


def number_rows(df: DataFrame, order: Sequence[str], id_col: str) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... following ``order`` (which must be unique)."""
    checkpoint_root(df.sparkSession)
    order = list(order)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("__nr_part"), F.monotonically_increasing_id().alias("__nr_mono"))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("__nr_part").agg(F.count(F.lit(1)).alias("__nr_n"), F.min("__nr_mono").alias("__nr_first"))
    before = Window.orderBy("__nr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__nr_part", "__nr_first", F.coalesce(F.sum("__nr_n").over(before), F.lit(0)).alias("__nr_before"))
    numbered = tagged.join(F.broadcast(offsets), "__nr_part")
    return numbered.select(
        (F.col("__nr_before") + F.col("__nr_mono") - F.col("__nr_first") + 1).alias(id_col),
        *[F.col(c) for c in df.columns],
    )


def new_keys(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` whose ``key`` does not occur in ``old``.

    An ``old`` table without that column counts as empty. The anti join
    keeps only the key of ``old``, so the optimizer can broadcast it when
    its measured size allows.
    """
    if key not in old.columns:
        return new
    return new.join(old.select(key).where(F.col(key).isNotNull()), key, "left_anti")
