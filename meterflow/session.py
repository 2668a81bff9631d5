"""Session settings and the shared work folder.

Intermediate tables and checkpoints go to the shared folder the cluster names
in ``spark.checkpoint.dir``.  It is read from the session; only a local-mode
session without one gets a fresh folder of its own.  A cluster session without
it is an error, since a machine-local folder would not survive an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

# Settings the service relies on.  Lookups keep Spark's automatic choice of
# bucketed scans: a plain key filter then reads only the matching bucket's
# files but splits them over many tasks, so a hot subscription's bucket is not
# read by a single task.  Partitions of the fact are pruned at run time also
# where the wanted subscriptions are too many to broadcast.  Shuffle files go
# when their query has ended, so a job of several steps needs the disk space of
# its largest step, not of all.
SERVICE_CONF = {
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.dynamicPartitionPruning.reuseBroadcastOnly": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in SERVICE_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, app_name: str = "meterflow", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with UTC time, the service settings and no web UI.

    ``master`` and ``shuffle_partitions`` default to what ``spark-submit`` or
    the cluster configures.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    b = (b
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false"))
    for k, v in {**SERVICE_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return sc.getCheckpointDir() or found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running meterflow jobs")
    local = tempfile.mkdtemp(prefix="meterflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job run, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/meterflow/{purpose}-{uuid.uuid4().hex[:12]}"


def written_once(df: "DataFrame", purpose: str) -> "DataFrame":
    """``df`` written to a fresh work folder and read back, so that it is computed once and Spark knows its size."""
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def counted_once(df: "DataFrame", purpose: str) -> tuple["DataFrame", int]:
    """As :func:`written_once`, with the number of rows, which are counted while they are written."""
    rows = Observation()
    stored = written_once(df.observe(rows, F.count(F.lit(1)).alias("n")), purpose)
    return stored, rows.get["n"]


def side_by_side(task: Callable, items: Iterable, at_once: int = 6) -> Iterator:
    """``task`` of each item, several at once, in the order of the items.

    Small Spark jobs leave most of a cluster idle, so independent ones share it.
    After a failure no further item is started.
    """
    with ThreadPoolExecutor(at_once) as pool:
        waiting = [pool.submit(inheritable_thread_target(task), item) for item in items]
        try:
            for one in waiting:
                yield one.result()
        finally:
            for one in waiting:
                one.cancel()


def rows_frame(spark: SparkSession, rows: list[tuple], schema) -> "DataFrame":
    """A small DataFrame of literal rows, built JVM side (no Python workers needed).

    ``schema`` is a ``StructType``.  Used for bookkeeping rows such as
    publications and pinned versions.
    """
    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def by_run(raw: "DataFrame") -> "DataFrame":
    """Usage records of many runs stored in one folder per run, so that reading a run costs no more than that run."""
    path = f"{new_work_dir(raw.sparkSession, 'runs')}/table"
    raw.hint("rebalance", "run_id").write.partitionBy("run_id").parquet(path)
    return raw.sparkSession.read.schema(raw.schema).parquet(path)
