"""Reading the store's tables from a relational database over JDBC.

A plain JDBC read is one task per table. Giving a numeric partition column
and its bounds splits the read into ``num_partitions`` range queries that
run in parallel; filters and column selection applied to the result are
still sent to the database as WHERE clauses and column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcStore:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def options(
        self,
        table: str,
        partition_column: str | None = None,
        lower: int | None = None,
        upper: int | None = None,
        num_partitions: int | None = None,
        fetch_size: int = 10_000,
    ) -> dict[str, str]:
        opts = {"url": self.url, "dbtable": table, "fetchsize": str(fetch_size)}
        for key, value in (("user", self.user), ("password", self.password), ("driver", self.driver)):
            if value is not None:
                opts[key] = value
        if partition_column is not None:
            if lower is None or upper is None or not num_partitions:
                raise ValueError("a partitioned read needs lower, upper and num_partitions")
            opts.update(
                partitionColumn=partition_column,
                lowerBound=str(lower),
                upperBound=str(upper),
                numPartitions=str(num_partitions),
            )
        opts.update(self.extra)
        return opts


def read_jdbc(spark: SparkSession, store: JdbcStore, table: str, **partitioning) -> DataFrame:
    """Read ``table`` from ``store`` (see ``JdbcStore.options`` for partitioning)."""
    return spark.read.format("jdbc").options(**store.options(table, **partitioning)).load()
