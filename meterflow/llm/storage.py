"""Intermediate tables in the shared folder, so that a lost executor costs only its own tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.session import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: computed once, with no lineage behind it."""
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
