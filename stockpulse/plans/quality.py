"""Data-quality checks the relational store declares: primary keys, foreign
keys, required columns and the unique retailer address."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse import schemas
from stockpulse.plans.aggregates import DAILY_AGGREGATES_SQL

# Primary key of each store table.
PRIMARY_KEYS = {
    "product_catalog": ["product_id"],
    "retailer_sites": ["retailer_id"],
    "stock_snapshot": ["retailer_id", "product_id"],
    "load_marks": ["module"],
    "replay_state": ["id"],
    "daily_aggregates": ["ds", "retailer_id", "product_id", "order_status"],
}

# (referencing table, column) -> (referenced table, column).
FOREIGN_KEYS = [
    ("stock_snapshot", "product_id", "product_catalog", "product_id"),
    ("stock_snapshot", "retailer_id", "retailer_sites", "retailer_id"),
    ("daily_aggregates", "product_id", "product_catalog", "product_id"),
    ("daily_aggregates", "retailer_id", "retailer_sites", "retailer_id"),
]

# Columns declared NOT NULL; None means every column of the table.
REQUIRED = {
    "product_catalog": None,
    "retailer_sites": None,
    "stock_snapshot": None,
    "load_marks": ["module"],
    "replay_state": ["id", "num_sent"],
    "daily_aggregates": ["ds", "product_id", "retailer_id", "order_status"],
}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_pk(tables: Mapping[str, DataFrame], keys: Mapping[str, list[str]] = PRIMARY_KEYS) -> DataFrame:
    """Key values held by more than one row, per table."""
    frames = []
    for name, cols in keys.items():
        counted = tables[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        key_text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
        frames.append(counted.select(F.lit(name).alias("table_name"), key_text.alias("key_value"), "n"))
    return _union(frames)


def check_fk(tables: Mapping[str, DataFrame], refs=FOREIGN_KEYS) -> DataFrame:
    """Referencing values with no row in the referenced table.

    Values are counted per reference before the anti join, so the join sees
    one row per distinct value.
    """
    frames = []
    for src, col, dst, dst_col in refs:
        counted = (
            tables[src].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        )
        target = tables[dst].select(F.col(dst_col).alias(col))
        missing = counted.join(target, col, "left_anti")
        frames.append(
            missing.select(F.lit(f"{src}.{col}").alias("ref"), F.col(col).cast("long").alias("value"), "n")
        )
    return _union(frames)


def check_not_null(tables: Mapping[str, DataFrame], required=REQUIRED) -> DataFrame:
    """Null count of every required column (zeros included), one scan per table."""
    frames = []
    for name, cols in required.items():
        df = tables[name]
        cols = cols or df.columns
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in cols])
            ).alias("_c")
        )
        frames.append(stacked.select(F.lit(name).alias("table_name"), "_c.column_name", "_c.n_null"))
    return _union(frames)


def check_unique(retailer_sites: DataFrame) -> DataFrame:
    """Address triples named by more than one retailer."""
    triple = ["retailer_country", "retailer_state", "retailer_city"]
    return (
        retailer_sites.groupBy(*triple)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


CHECK_UNIQUE_SQL = """
select retailer_country, retailer_state, retailer_city, count(*) as n
from retailer_sites
group by all
having count(*) > 1
"""


def _pk_sql() -> str:
    parts = []
    for name, cols in PRIMARY_KEYS.items():
        key = " || '|' || ".join(f"coalesce(cast({c} as varchar), '')" for c in cols)
        parts.append(
            f"select '{name}' as table_name, {key} as key_value, count(*) as n from {name} "
            f"group by {', '.join(cols)} having count(*) > 1"
        )
    return "\nunion all\n".join(parts)


def _fk_sql() -> str:
    parts = []
    for src, col, dst, dst_col in FOREIGN_KEYS:
        parts.append(
            f"select '{src}.{col}' as ref, cast({col} as bigint) as value, count(*) as n from {src} "
            f"where {col} is not null and {col} not in (select {dst_col} from {dst} where {dst_col} is not null) "
            f"group by {col}"
        )
    return "\nunion all\n".join(parts)


CHECK_PK_SQL = f"with daily_aggregates as ({DAILY_AGGREGATES_SQL})\n{_pk_sql()}"
CHECK_FK_SQL = f"with daily_aggregates as ({DAILY_AGGREGATES_SQL})\n{_fk_sql()}"


def _not_null_sql() -> str:
    parts = []
    for name, cols in REQUIRED.items():
        cols = cols or list(schemas.TABLES[name].names)
        for c in cols:
            parts.append(f"select '{name}' as table_name, '{c}' as column_name, count(*) - count({c}) as n_null from {name}")
    return f"with daily_aggregates as ({DAILY_AGGREGATES_SQL})\n" + "\nunion all\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
