"""Named Parquet tables in a data directory (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Partitions that ``spread`` makes at least of each one it finds, as a full split grows several times when it is decoded.
PARTS_PER_SPLIT = 8


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster when a scan yields fewer tasks than cores.

    Unsplittable inputs (gzip text, single-row-group Parquet) give one task per
    file, which leaves the CPU-heavy parsing and typing to a few cores.  Only
    then are rows redistributed round-robin; inputs that already split into
    enough tasks are left alone, so large scans never pay a shuffle for this.
    The number of partitions follows the number of splits, so that a task's share
    stays bounded.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    try:
        current = df.rdd.getNumPartitions()
    except Exception:  # partition count unavailable (e.g. a remote session)
        return df
    return df.repartition(max(target, PARTS_PER_SPLIT * current)) if current < target else df
