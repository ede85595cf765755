"""Intermediate tables kept in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.session import run_dir


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it as read back.

    Later steps then start from files rather than from a long lineage, so a
    lost executor costs only its running tasks.
    """
    path = f"{run_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
