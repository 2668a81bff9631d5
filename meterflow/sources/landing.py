"""The landing-area listing: which slices and files make up each delivery run.

A data file is ``<root>/Slice=<digits>/RunId=<10 digits>/<name>`` where the
name ends in ``.json.gz`` and starts with neither ``.`` nor ``_``, and no path
segment starts with ``_`` (``_temporary`` folders, ``_SUCCESS`` markers).
Checksums, temporary files and malformed run or slice folders are ignored.
Zero-byte data files still count: the run announced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DATA_FILE = r"^(.*/)?Slice=([0-9]+)/RunId=([0-9]{10})/([^/._][^/]*\.json\.gz)$"


def data_files(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Listing rows that are run data files, with ``run_id`` and ``slice``."""
    p = F.col(path_col)
    ok = p.rlike(_DATA_FILE) & ~p.rlike(r"(^|/)_")
    return (listing.where(ok)
            .withColumn("run_id", F.regexp_extract(p, _DATA_FILE, 3))
            .withColumn("slice", F.regexp_extract(p, _DATA_FILE, 2).try_cast("int")))


def run_manifest(listing: DataFrame) -> DataFrame:
    """One row per run: sorted slices, file count and total bytes."""
    return (data_files(listing).groupBy("run_id")
            .agg(F.array_sort(F.collect_set("slice")).alias("slices"),
                 F.count(F.lit(1)).alias("file_count"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes")))


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """List every file under a landing root as ``(path, size_bytes, modified_at)``.

    Only file metadata is read (``binaryFile`` with the content column pruned).
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select(F.col("path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified_at")))
