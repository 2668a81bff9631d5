"""Accumulating typed runs.

Each newly typed run is added to the usage gathered so far, matching columns
by name and keeping duplicates.  A run is stored in its own ``run_id=<id>``
folder, written with overwrite, so appending the same run again after a
failure replaces it instead of doubling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators.normalize import normalize_usage
from meterflow.schema import STORED_COLUMNS, TYPED_USAGE_SCHEMA

ACCUMULATED_SCHEMA = T.StructType([T.StructField("run_id", T.StringType(), True), *TYPED_USAGE_SCHEMA.fields])


def append_runs(accumulated: str, raw_runs: DataFrame) -> None:
    """Type the raw records of one or more runs and add them, each under its ``run_id``, in one job."""
    typed = normalize_usage(raw_runs, keep=["run_id"])
    typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(accumulated)


def read_accumulated(spark: SparkSession, accumulated: str) -> DataFrame:
    """All appended runs, ``run_id`` first, then the 45 fact columns by name."""
    df = spark.read.schema(ACCUMULATED_SCHEMA).option("basePath", accumulated).parquet(accumulated)
    return df.select(F.col("run_id"), *[F.col(c) for c in STORED_COLUMNS])
