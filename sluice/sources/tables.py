"""Batch reads of the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of ``<name>.parquet`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema.

    Column pruning and filters applied later reach the Parquet scan.
    """
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(base_dir, name))
