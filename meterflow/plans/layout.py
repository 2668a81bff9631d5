"""Physical layouts of the fact: clustered, partitioned and bucketed Parquet.

* Clustered layout: ``repartition(n, SubscriptionId)`` puts every row of a
  subscription in one of ``n`` partitions, sorted inside each partition by
  latest ingest time (nulls first), one file per partition.
* Partitioned layout: one folder per hash of the subscription, sorted by
  subscription, which is how snapshots store the fact.  Spark skips the folders
  a lookup or join does not need.
* Covering copy: a table bucketed on a lookup key and sorted by it, holding
  every column a lookup needs, so an equality or ``IN`` lookup reads only the
  matching buckets.  The shuffle feeding it uses Spark's ``rebalance`` hint,
  which keeps keys together but lets adaptive execution split a bucket that a
  hot key makes too big (that bucket is then written as several files).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.lookup import PART_PREFIX, subscription_part
from meterflow.schema import INGEST_TIME, SUBSCRIPTION


def cluster_by_subscription(fact: DataFrame, n: int = 158) -> DataFrame:
    return fact.repartition(n, SUBSCRIPTION)


def sort_by_ingest_time(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(F.col(INGEST_TIME).asc_nulls_first())


def write_clustered(fact: DataFrame, path: str, n: int = 158) -> None:
    """Write the clustered, ingest-sorted layout (one file per partition)."""
    sort_by_ingest_time(cluster_by_subscription(fact, n)).write.mode("overwrite").parquet(path)


def write_partitioned(fact: DataFrame, path: str, parts: int = 158, within: tuple[str, ...] = ()) -> None:
    """Write the fact in ``parts`` folders by subscription; a hot subscription's folder gets several files.

    With ``within`` these folders lie in folders by those columns.
    """
    folders = [*within, f"{PART_PREFIX}{parts}"]
    (fact.withColumn(folders[-1], subscription_part(F.col(SUBSCRIPTION), parts)).hint("rebalance", *folders)
     .sortWithinPartitions(*folders, SUBSCRIPTION, INGEST_TIME)
     .write.mode("overwrite").partitionBy(*folders).parquet(path))


def read_with_position(spark: SparkSession, path: str) -> DataFrame:
    """A written layout with each row's file (``_file``) and position in it (``_row``)."""
    return spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("_file"),
                                           F.col("_metadata.row_index").alias("_row"))


def partitions_per_subscription(layout: DataFrame) -> DataFrame:
    """Per subscription (null is one group): its rows and the number of files holding them."""
    return (layout.groupBy(SUBSCRIPTION)
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("_file").alias("partitions")))


def ingest_order_violations(layout: DataFrame) -> DataFrame:
    """Per subscription: rows whose file predecessor has a later ingest time, or a null after a value.

    Each row meets the row just before it in the same file through a join on
    ``(file, row index)``, which spreads evenly over tasks even when one file
    holds a hot subscription.
    """
    df = layout.select(SUBSCRIPTION, INGEST_TIME, "_file", "_row")
    before = df.select("_file", (F.col("_row") + 1).alias("_row"),
                       F.col(INGEST_TIME).alias("_prev"), F.lit(True).alias("_has_prev"))
    cur, prev = F.col(INGEST_TIME), F.col("_prev")
    bad = F.coalesce(F.col("_has_prev"), F.lit(False)) & ((prev.isNotNull() & cur.isNull()) | (cur < prev))
    return (df.join(before, ["_file", "_row"], "left").select(SUBSCRIPTION, bad.alias("_bad"))
            .groupBy(SUBSCRIPTION)
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum(F.col("_bad").cast("bigint")).alias("out_of_order")))


def table_name(root: str, kind: str, tag: str) -> str:
    """Catalog name of a covering copy: unique per store root, kind and version tag."""
    h = hashlib.sha1(root.encode("utf-8")).hexdigest()[:8]
    safe = "".join(ch if ch.isalnum() else "_" for ch in tag)
    return f"mf_{h}_{kind}_{safe}"


def write_cover(df: DataFrame, name: str, path: str, key: str, buckets: int,
                sort_cols: list[str] | tuple[str, ...] = ()) -> None:
    """(Re)build a covering copy of ``df`` bucketed and sorted on ``key``.

    Overwrites the table name and its folder in place, whatever an earlier or
    interrupted build left there.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (df.hint("rebalance", buckets, key).write.mode("overwrite")
     .bucketBy(buckets, key).sortBy(key, *sort_cols)
     .option("path", path).saveAsTable(name))


def register_cover(spark: SparkSession, name: str, path: str, key: str, buckets: int, schema_ddl: str) -> None:
    """Register an existing covering copy's files under ``name`` (e.g. in a new process)."""
    if spark.catalog.tableExists(name):
        return
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")


def cover_usage(fact: DataFrame, name: str, path: str, buckets: int = 158) -> None:
    write_cover(fact, name, path, SUBSCRIPTION, buckets, [INGEST_TIME])
