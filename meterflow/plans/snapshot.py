"""Versioned usage snapshots: fact plus both resolvers of one run.

Layout under a store root::

    <root>/runs/<run_id>/v<version>/fact                 partitioned by a hash of SubscriptionId
    <root>/runs/<run_id>/v<version>/enrollment_resolver  bucketed on EnrollmentId
    <root>/runs/<run_id>/v<version>/account_resolver     bucketed on AccountId
    <root>/publications                                  append-only log

A version is written whole (re-writing it replaces its data), then published
by appending one log row **last**.  A published version is never written
again.  Readers pin one version per batch, so a fact is never paired with
another version's resolver.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property, reduce
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators.resolvers import account_resolver, enrollment_resolver
from meterflow.plans.layout import register_cover, table_name, write_cover, write_partitioned
from meterflow.plans.publication import live_snapshot, version_states
from meterflow.session import rows_frame
from meterflow.schema import SUBSCRIPTION, TYPED_USAGE_SCHEMA

MOST_PARTS = 158
ROWS_PER_PART = 50_000
TABLES = ("fact", "enrollment_resolver", "account_resolver")
_KEYS = {"enrollment_resolver": "EnrollmentId", "account_resolver": "AccountId"}
PUBLICATION_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("published_at", T.TimestampType(), False),
])


class PublishedVersionError(RuntimeError):
    """Raised on an attempt to write into a version readers may already use."""


def read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``; None if the path does not exist.  Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class Snapshot:
    """One pinned version: the fact and both resolvers, read from storage."""
    run_id: str
    version: int
    path: str
    store: SnapshotStore

    @cached_property
    def fact(self) -> DataFrame:
        return self.store.table("fact", self.run_id, self.version)

    @cached_property
    def enrollments(self) -> DataFrame:
        return self.store.table("enrollment_resolver", self.run_id, self.version)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.store.table("account_resolver", self.run_id, self.version)

    @property
    def most_rows(self) -> int:
        """The rows of the largest extract: of one subscription, enrollment or account."""
        return self.store.most_rows(self.run_id, self.version)


class SnapshotStore:
    """Snapshot versions under one root.

    ``parts`` is the number of folders of a version's fact, by default as many as
    its rows fill, up to ``MOST_PARTS``.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int | None = None, resolver_buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts
        self.resolver_buckets = resolver_buckets
        self._made: set[str] = set()
        self._most_rows: dict[tuple[str, int], int] = {}
        self._counting = Lock()

    # -- paths and names -------------------------------------------------
    def version_path(self, run_id: str, version: int) -> str:
        return f"{self.root}/runs/{run_id}/v{int(version)}"

    @property
    def publications_path(self) -> str:
        return f"{self.root}/publications"

    def name(self, table: str, run_id: str, version: int) -> str:
        return table_name(self.root, table, f"{run_id}_v{int(version)}")

    # -- publication log -------------------------------------------------
    def publications(self) -> DataFrame:
        found = read_if_there(self.spark, self.publications_path, PUBLICATION_SCHEMA)
        return rows_frame(self.spark, [], PUBLICATION_SCHEMA) if found is None else found

    def is_published(self, run_id: str, version: int) -> bool:
        p = self.publications()
        return p.where((F.col("run_id") == run_id) & (F.col("version") == int(version))).limit(1).count() > 0

    def next_version(self, run_id: str) -> int:
        top = self.publications().where(F.col("run_id") == run_id).agg(F.max("version")).first()[0]
        return 1 if top is None else int(top) + 1

    def latest_versions(self) -> dict[str, int]:
        """The newest published version of each run.  The log has one row per refresh."""
        return dict(self.publications().groupBy("run_id").agg(F.max("version")).collect())

    def publish(self, run_id: str, version: int) -> None:
        """Append the publication row; call only after every table is written."""
        self.publish_runs({run_id: version})

    def publish_runs(self, versions: dict[str, int]) -> None:
        """Publish a version of each of several runs; readers see all of them or none."""
        rows = [(run_id, int(version), self.version_path(run_id, version), None) for run_id, version in versions.items()]
        log = rows_frame(self.spark, rows, PUBLICATION_SCHEMA).withColumn("published_at", F.current_timestamp())
        log.coalesce(1).write.mode("append").parquet(self.publications_path)

    # -- writing ---------------------------------------------------------
    def write(self, fact: DataFrame, run_id: str, version: int) -> dict[str, str]:
        """Write fact and resolvers of one unpublished version, replacing earlier tries."""
        if self.is_published(run_id, version):
            raise PublishedVersionError(f"version {version} of run {run_id} is already published")
        base = self.version_path(run_id, version)
        files, folder = self._files(base)
        if not files.exists(folder):
            self._made.add(base)
        names = {t: self.name(t, run_id, version) for t in TABLES}
        write_partitioned(fact, f"{base}/fact", self.parts or min(MOST_PARTS, fact.count() // ROWS_PER_PART + 1))
        self._name_fact(run_id, version)
        # Resolvers come from the written files: two columns, partially aggregated.
        stored = self.spark.table(names["fact"])
        for t, derive in (("enrollment_resolver", enrollment_resolver), ("account_resolver", account_resolver)):
            write_cover(derive(stored), names[t], f"{base}/{t}", _KEYS[t], self.resolver_buckets)
        return names

    def write_runs(self, facts: DataFrame, versions: dict[str, int]) -> None:
        """Write an unpublished version of each of several runs, in as few jobs as a single run takes.

        ``facts`` holds the rows of all runs with their ``run_id``; it is read more
        than once.  The tables are written for all runs together, and each run's
        folders are then moved to their place.
        """
        published = {(r["run_id"], r["version"]) for r in self.publications().select("run_id", "version").distinct().collect()}
        if taken := sorted(published & set(versions.items())):
            raise PublishedVersionError(f"already published: {taken}")
        left_over = [run_id for run_id, version in versions.items() if self._files_left(run_id, version)]
        for run_id in left_over:
            self.write(facts.where(F.col("run_id") == run_id).select(*TYPED_USAGE_SCHEMA.names), run_id, versions[run_id])
        runs = [run_id for run_id in versions if run_id not in left_over]
        if not runs:
            return
        rows = dict(facts.groupBy("run_id").count().collect())
        parts = {run_id: self.parts or min(MOST_PARTS, rows.get(run_id, 0) // ROWS_PER_PART + 1) for run_id in runs}
        build = uuid.uuid4().hex[:12]
        base = f"{self.root}/building/{build}"
        numbered = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("_run", T.IntegerType())])
        stored = []
        for n in sorted(set(parts.values())):
            of_size = rows_frame(self.spark, [(run_id, i) for i, run_id in enumerate(runs) if parts[run_id] == n], numbered)
            write_partitioned(facts.join(F.broadcast(of_size), "run_id").select("_run", *TYPED_USAGE_SCHEMA.names),
                              f"{base}/fact-{n}", n, ("_run",))
            stored.append(self.spark.read.schema(f"{TYPED_USAGE_SCHEMA.toDDL()}, _run int").parquet(f"{base}/fact-{n}")
                          .select("_run", *_KEYS.values(), SUBSCRIPTION))
        pairs = reduce(DataFrame.unionAll, stored)
        for table, owner in _KEYS.items():
            name = table_name(self.root, table, build)
            (pairs.select("_run", owner, SUBSCRIPTION).distinct().hint("rebalance", "_run").write.partitionBy("_run")
             .bucketBy(self.resolver_buckets, owner).sortBy(owner).option("path", f"{base}/{table}").saveAsTable(name))
            self.spark.sql(f"DROP TABLE {name}")
        for i, run_id in enumerate(runs):
            place = self.version_path(run_id, versions[run_id])
            self._made.add(place)
            for table in TABLES:
                built = f"{base}/{table}{f'-{parts[run_id]}' * (table == 'fact')}/_run={i}"
                self._move(built, f"{place}/{table}")

    def _move(self, built: str, place: str) -> None:
        """Move a folder that this object wrote; a table without rows has none and gets an empty one."""
        files, target = self._files(place)
        source = self.spark._jvm.org.apache.hadoop.fs.Path(built)
        if not files.exists(source):
            files.mkdirs(target)
        elif not (files.mkdirs(target.getParent()) and files.rename(source, target)):
            raise OSError(f"could not move {built} to {place}")

    def _files(self, path: str):
        """The file system of a path, and the path as that file system takes it."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def expire(self, pinned: list[str] | tuple[str, ...] = ()) -> DataFrame:
        """The state of every published version; removes the data of expired ones that this object wrote.

        ``pinned`` holds the paths that unfinished batches still read.  Versions
        written by earlier processes are never removed, only listed.  The
        publication log is not changed.
        """
        states = version_states(self.publications(), pinned)
        # The log has one row per refresh.
        for path in {r["path"] for r in states.where("state = 'expired'").collect()} & self._made:
            files, folder = self._files(path)
            files.delete(folder, True)
            self._made.discard(path)
        return states

    def erase_subscription(self, subscription_id: int) -> dict[str, int]:
        """Remove one subscription from every stored run; returns the fact rows removed by run.

        A run's newest version that holds the subscription is followed by one
        without it, which readers see only when it is complete.  Once all runs are
        done, the versions that still hold erased rows are removed, so batches
        pinned to them must have ended.  Versions written by earlier processes
        cannot be removed here: they are not touched, and the erasure is refused
        before anything is written.
        """
        stored = [(r["run_id"], int(r["version"])) for r in self.publications().select("run_id", "version").distinct().collect()]
        erased = F.col(SUBSCRIPTION).eqNullSafe(F.lit(subscription_id).cast("bigint"))
        there = [v for v in sorted(stored) if self._files_left(*v)]
        counts = self.stored_rows("fact", there).where(erased).groupBy("run_id", "version").count().collect() if there else []
        held = {(run_id, version): n for run_id, version, n in counts}
        foreign = sorted(v for v in held if self.version_path(*v) not in self._made)
        if foreign:
            raise PermissionError(f"versions written by another process hold the subscription: {foreign}")
        newest = dict(sorted(stored))
        removed = {run_id: held.get((run_id, version), 0) for run_id, version in newest.items()}
        due = [(run_id, version) for run_id, version in newest.items() if removed[run_id]]
        if due:
            following = {run_id: version + 1 for run_id, version in due}
            self.write_runs(self.stored_rows("fact", due).where(~erased), following)
            self.publish_runs(following)
        for run_id, version in held:
            self._remove(run_id, version)
        return removed

    def stored_rows(self, table: str, versions: list[tuple[str, int]]) -> DataFrame:
        """The rows of one table of several versions, read in one scan, with their ``run_id`` and ``version``."""
        schema = TYPED_USAGE_SCHEMA if table == "fact" else f"{_KEYS[table]} bigint, {SUBSCRIPTION} bigint"
        rows = (self.spark.read.schema(schema).option("recursiveFileLookup", "true")
                .parquet(*[f"{self.version_path(*v)}/{table}" for v in versions]))
        of = r".*/runs/([^/]+)/v([0-9]+)/[^/]+/.*"
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        return rows.select("*", F.regexp_extract(path, of, 1).alias("run_id"), F.regexp_extract(path, of, 2).cast("bigint").alias("version"))

    def exists(self, path: str) -> bool:
        files, folder = self._files(path)
        return files.exists(folder)

    def _files_left(self, run_id: str, version: int) -> bool:
        return self.exists(self.version_path(run_id, version))

    def _remove(self, run_id: str, version: int) -> None:
        """Forget a version that this object wrote, and remove its files."""
        path = self.version_path(run_id, version)
        self.spark.catalog.dropTempView(self.name("fact", run_id, version))
        for table in _KEYS:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table, run_id, version)}")
        files, folder = self._files(path)
        files.delete(folder, True)
        self._made.discard(path)

    # -- reading ---------------------------------------------------------
    def _name_fact(self, run_id: str, version: int) -> None:
        """Make a version's fact readable by name, with the files it has now."""
        path = f"{self.version_path(run_id, version)}/fact"
        fact = self.spark.read.schema(TYPED_USAGE_SCHEMA).parquet(path)
        fact.createOrReplaceTempView(self.name("fact", run_id, version))

    def table(self, table: str, run_id: str, version: int) -> DataFrame:
        name = self.name(table, run_id, version)
        if not self.spark.catalog.tableExists(name):
            if table == "fact":
                self._name_fact(run_id, version)
            else:
                schema = T.StructType([T.StructField(_KEYS[table], T.LongType()),
                                       T.StructField(SUBSCRIPTION, T.LongType())])
                register_cover(self.spark, name, f"{self.version_path(run_id, version)}/{table}",
                               _KEYS[table], self.resolver_buckets, schema.toDDL())
        return self.spark.table(name)

    def most_rows(self, run_id: str, version: int) -> int:
        """The rows of a published version's largest extract, counted on first use."""
        with self._counting:
            if (run_id, version) not in self._most_rows:
                counts = self.table("fact", run_id, version).groupBy(SUBSCRIPTION).agg(F.count(F.lit(1)).alias("n"))
                owned = [self.table(t, run_id, version).where(F.col(owner).isNotNull()).join(counts, SUBSCRIPTION).groupBy(owner).agg(F.sum("n").alias("n")).select("n")
                         for t, owner in _KEYS.items()]
                most = reduce(DataFrame.unionAll, owned, counts.select("n")).agg(F.max("n")).first()[0]
                self._most_rows[run_id, version] = most or 0
            return self._most_rows[run_id, version]

    def snapshot(self, run_id: str, version: int) -> Snapshot:
        return Snapshot(run_id, int(version), self.version_path(run_id, version), self)

    def live(self) -> tuple[str, int] | None:
        # The log has one row per refresh; in one partition it takes a single job.
        row = live_snapshot(self.publications().coalesce(1)).first()
        return None if row is None else (row["run_id"], int(row["version"]))

    def pin(self) -> Snapshot:
        """The live version, fixed for the caller's whole batch."""
        found = self.live()
        if found is None:
            raise LookupError("no snapshot has been published yet")
        return self.snapshot(*found)

    # -- views and cache ---------------------------------------------------
    def register_views(self, run_id: str, version: int) -> dict[str, str]:
        """Global temp views ``usage_<table>_<run>_v<version>``, visible to every session."""
        names = {}
        for t in TABLES:
            view = f"usage_{t}_{run_id}_v{int(version)}"
            self.table(t, run_id, version).createOrReplaceGlobalTempView(view)
            names[t] = view
        return names

    def cache(self, keep: tuple[str, int], retire: tuple[str, int] | None = None) -> None:
        """Keep the live version's tables in memory and release a retired one."""
        for t in TABLES:
            self.table(t, *keep)
            self.spark.catalog.cacheTable(self.name(t, *keep))
            if retire is not None and self.spark.catalog.tableExists(self.name(t, *retire)):
                self.spark.catalog.uncacheTable(self.name(t, *retire))


def build_and_publish(store: SnapshotStore, fact: DataFrame, run_id: str, version: int | None = None) -> Snapshot:
    """Write a new version of ``run_id`` and publish it last."""
    v = store.next_version(run_id) if version is None else int(version)
    store.write(fact, run_id, v)
    store.publish(run_id, v)
    return store.snapshot(run_id, v)

