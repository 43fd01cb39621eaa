"""Keep one row per key, chosen by an ordering column.

``min_by``/``max_by`` aggregates choose within an aggregation that has a
map-side partial step, so a key holding a large share of the rows is
reduced on every mapper before the shuffle instead of landing whole in one
task (as a ``row_number`` window would).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str] | None, fn) -> DataFrame:
    keys = list(keys)
    values = [c for c in (values or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(fn(F.struct(*values), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def keep_first(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str] | None = None) -> DataFrame:
    """Per key, the values of the row with the smallest ``order``."""
    return _pick(df, keys, order, values, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str] | None = None) -> DataFrame:
    """Per key, the values of the row with the greatest ``order``."""
    return _pick(df, keys, order, values, F.max_by)


def distinct_lines(order_lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``order_item_id``: repeats of a line are dropped, keeping
    the copy with the smallest ``pos``.

    ``columns`` (``pos`` is always kept) limits what is carried through the
    shuffle; by default all columns are kept in their order.
    """
    wanted = list(columns) if columns is not None else list(order_lines.columns)
    keep = ["pos", *[c for c in wanted if c not in ("pos", "order_item_id")]]
    kept = keep_first(order_lines.select("order_item_id", *keep), ["order_item_id"], "pos")
    return kept.select(*[c for c in order_lines.columns if c in keep or (c == "order_item_id" and c in wanted)])
