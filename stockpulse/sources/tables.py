"""Parquet tables of the store, read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockpulse import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Declaring the schema skips inference and fails fast when a file's types
    drift; column pruning and filter pushdown still reach the Parquet scan.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | None = None, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``; None if nothing was written there yet. Any other
    failure to read it is raised."""
    reader = spark.read.options(**options)
    try:
        return (reader.schema(schema) if schema else reader).parquet(path)
    except AnalysisException as e:
        # without a schema, a folder whose first write never finished has none to infer
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
