"""Top-k with a total order and a rank column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must be total), ranked 1..k.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own k best rows, so only k rows per task reach the final step.
    The rank is numbered over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *best.columns)
