"""Joins of rows to inclusive date ranges, as equi-joins on the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_days(ranges: DataFrame, start: str, end: str, day: str) -> DataFrame:
    """One row per day of each ``[start, end]`` range (none when start > end).

    Turning a range predicate into day rows lets the join with a large fact
    table run as a hash join on the day instead of a nested loop. The number
    of rows per range is its length in days, not a function of the data.
    """
    days = F.when(F.col(start) <= F.col(end), F.sequence(F.col(start), F.col(end)))
    return ranges.select("*", F.explode(days).alias(day))
