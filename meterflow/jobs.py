"""Runnable jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame.  Jobs that write
(snapshots, covering copies, quarantines, chunk tables) write into a fresh
folder under the session's shared checkpoint folder and return what they read
back from storage.

Tables: ``usage_records`` (raw usage rows with ``run_id``, ``slice`` and
``file_path``), ``usage_lines`` (raw text lines), ``run_files`` (landing
listing), ``request_polls`` (poll bodies), ``delivery_receipts`` and
``snapshot_publications``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import session as S
from meterflow.functions.render import row_json, row_string_json
from meterflow.operators import audits as A
from meterflow.operators import chunks as C
from meterflow.operators import receipts as R
from meterflow.operators import resolvers as RV
from meterflow.operators import routing as RT
from meterflow.operators.delivery import FolderSender, deliver_chunks as send_chunks
from meterflow.operators.interval import filter_reporting_interval as interval_filter
from meterflow.operators.lookup import (
    project_extract as served, resolve_subscriptions as resolve, usage_by_owner,
    usage_by_subscription as by_subscription,
)
from meterflow.operators.normalize import normalize_usage as normalize
from meterflow.plans import layout as L
from meterflow.plans import publication as P
from meterflow.plans.snapshot import SnapshotStore, build_and_publish
from meterflow.schema import (
    DOUBLE_TEXT_COLUMNS, INT_TEXT_COLUMNS, LONG_ID_COLUMNS, NARROW_INT_COLUMNS, SERVED_COLUMNS,
    STORED_COLUMNS, TIMESTAMP_TEXT_COLUMNS,
)
from meterflow.sources import requests as Q
from meterflow.sources import usage_text as U
from meterflow.sources.landing import run_manifest as manifest
from meterflow.sources.tables import read_table, spread

_COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
_CACHE_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("run_id", T.StringType()),
                              T.StructField("cached", T.BooleanType()), T.StructField("row_count", T.LongType())])

_ANSWER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("poll_id", T.LongType()), ("msg_no", T.IntegerType()), ("RequestId", T.StringType()), ("run_id", T.StringType()),
    ("version", T.LongType()), ("status", T.StringType()), ("reason", T.StringType()), ("row_count", T.LongType()))])
_RENEWED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("poll_id", T.LongType()), ("msg_no", T.IntegerType()), ("RequestId", T.StringType()), ("old_rows", T.LongType()),
    ("new_rows", T.LongType()))])
_ERASED_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("removed_rows", T.LongType())])

DEFAULT_ENROLLMENT = 69999999
DEFAULT_ACCOUNT = 49999999
DEFAULT_SUBSCRIPTION = 2000000000


# ---------------------------------------------------------------- the fact
def raw_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw usage records, spread over the cluster if the scan splits too little."""
    return spread(read_table(spark, data_dir, "usage_records"))


def usage_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed fact over every usage record, repeats kept."""
    return normalize(raw_usage(spark, data_dir))


def normalize_usage(spark, data_dir):
    """The typed 45-column fact: 21 fields converted, no row dropped."""
    return usage_fact(spark, data_dir)


def normalize_usage_true_max_time(spark, data_dir):
    """The typed fact with ``maxUsageTime`` parsed from its own text."""
    return normalize(raw_usage(spark, data_dir), true_max_time=True)


def cast_long(spark, data_dir):
    """The seven text ids and the billing month as 64-bit integers (``BillableItemId`` passes through)."""
    return usage_fact(spark, data_dir).select(
        *[c for c in STORED_COLUMNS if c in LONG_ID_COLUMNS or c == "BillableItemId"])


def cast_int(spark, data_dir):
    """Service and location ids narrowed to 32 bits, and the ``yyyyMMdd`` usage date as an integer."""
    return usage_fact(spark, data_dir).select(*NARROW_INT_COLUMNS, *INT_TEXT_COLUMNS)


def cast_double(spark, data_dir):
    """The exchange rate and the four unit prices as doubles."""
    return usage_fact(spark, data_dir).select(*DOUBLE_TEXT_COLUMNS)


def parse_date(spark, data_dir):
    """Billing month and usage date as the UTC dates of their instants."""
    return usage_fact(spark, data_dir).select("BillingMonthdt", "UsageDatedt")


def parse_timestamp(spark, data_dir):
    """Usage and ingest times as UTC instants."""
    return usage_fact(spark, data_dir).select(*TIMESTAMP_TEXT_COLUMNS)


def usage_day_start(spark, data_dir):
    """``maxUsageTime`` set to midnight UTC of the typed usage date."""
    return usage_fact(spark, data_dir).select("UsageDatedt", "maxUsageTime")


def project_extract(spark, data_dir):
    """The fact in served column order, enrollment first."""
    return served(usage_fact(spark, data_dir))


def rows_to_json(spark, data_dir):
    """Each fact row with its extract JSON (served order, nulls left out)."""
    return usage_fact(spark, data_dir).select(*SERVED_COLUMNS, row_json().alias("content"))


def rows_to_string_json(spark, data_dir):
    """Each fact row with a JSON object of all 45 values as strings."""
    return usage_fact(spark, data_dir).select(*STORED_COLUMNS, row_string_json().alias("content"))


def append_run(spark, data_dir):
    """Append every delivered run to an accumulated table, then read it back."""
    from meterflow.operators.append import append_runs, read_accumulated
    target = f"{S.new_work_dir(spark, 'append_run')}/usage"
    append_runs(target, raw_usage(spark, data_dir))
    return read_accumulated(spark, target)


# ------------------------------------------------------- resolvers, lookups
def enrollment_resolver(spark, data_dir):
    """Distinct enrollment-to-subscription pairs, nulls included."""
    return RV.enrollment_resolver(usage_fact(spark, data_dir))


def account_resolver(spark, data_dir):
    """Distinct account-to-subscription pairs, nulls included."""
    return RV.account_resolver(usage_fact(spark, data_dir))


def multi_owner_subscriptions(spark, data_dir):
    """Subscriptions seen under several enrollments or accounts."""
    fact = usage_fact(spark, data_dir)
    return RV.multi_owner_subscriptions(RV.enrollment_resolver(fact), RV.account_resolver(fact))


def hot_subscriptions(spark, data_dir, share: float = 0.01):
    """Subscriptions holding at least ``share`` of all rows, for partition planning."""
    return RV.hot_subscriptions(usage_fact(spark, data_dir), share)


def resolve_subscriptions(spark, data_dir, owner_type: str = "EnrollmentId", id: int = DEFAULT_ENROLLMENT):
    """Subscriptions seen under one enrollment or account."""
    return resolve(RV.owner_resolver(usage_fact(spark, data_dir), owner_type), owner_type, id)


def _lookup_tables(spark, data_dir, store_root: str | None):
    """Fact and resolvers: of the published snapshot under ``store_root``, else derived from the raw records."""
    if store_root:
        S.configure(spark)
        snap = SnapshotStore(spark, store_root).pin()
        return snap.fact, {"EnrollmentId": snap.enrollments, "AccountId": snap.accounts}
    fact = usage_fact(spark, data_dir)
    return fact, {owner: RV.owner_resolver(fact, owner) for owner in ("EnrollmentId", "AccountId")}


def usage_by_subscription(spark, data_dir, id: int = DEFAULT_SUBSCRIPTION, store_root: str | None = None):
    """All rows of one subscription."""
    return by_subscription(_lookup_tables(spark, data_dir, store_root)[0], id)


def usage_by_enrollment(spark, data_dir, id: int = DEFAULT_ENROLLMENT, strict_owner: bool = False,
                        store_root: str | None = None):
    """All rows of every subscription seen under one enrollment."""
    fact, resolvers = _lookup_tables(spark, data_dir, store_root)
    return usage_by_owner(fact, resolvers["EnrollmentId"], "EnrollmentId", id, strict_owner)


def usage_by_enrollment_strict(spark, data_dir, id: int = DEFAULT_ENROLLMENT):
    """The enrollment lookup restricted to rows recorded under that enrollment."""
    return usage_by_enrollment(spark, data_dir, id, strict_owner=True)


def usage_by_account(spark, data_dir, id: int = DEFAULT_ACCOUNT, strict_owner: bool = False,
                     store_root: str | None = None):
    """All rows of every subscription seen under one account."""
    fact, resolvers = _lookup_tables(spark, data_dir, store_root)
    return usage_by_owner(fact, resolvers["AccountId"], "AccountId", id, strict_owner)


def usage_by_account_strict(spark, data_dir, id: int = DEFAULT_ACCOUNT):
    """The account lookup restricted to rows recorded under that account."""
    return usage_by_account(spark, data_dir, id, strict_owner=True)


def charges_by_run(spark, data_dir):
    """Charges of each run per enrollment and billing month."""
    return A.charges_by_run(normalize(raw_usage(spark, data_dir), keep=["run_id"]))


def late_usage_rows(spark, data_dir, min_days: int = 10, max_days: int | None = 60):
    """Late usage rows per run and subscription."""
    return A.late_usage_rows(normalize(raw_usage(spark, data_dir), keep=["run_id"]), min_days, max_days)


def changed_subscriptions(spark, data_dir):
    """Subscriptions whose rows differ between the newest run and the one before."""
    return A.changed_subscriptions(normalize(raw_usage(spark, data_dir), keep=["run_id"]))


def account_for_files(spark, data_dir):
    """Every landed usage file with the rows loaded from it and the lines rejected."""
    return A.account_for_files(read_table(spark, data_dir, "run_files"), read_table(spark, data_dir, "usage_records"),
                               U.classify_usage_lines(usage_lines(spark, data_dir)))


def conversion_losses(spark, data_dir):
    """Raw values that typing turns into null, per run and field."""
    return A.conversion_losses(raw_usage(spark, data_dir))


def owner_periods(spark, data_dir):
    """From when to when each subscription was used under which enrollment and account."""
    return A.owner_periods(usage_fact(spark, data_dir))


def repeated_lines(spark, data_dir):
    """Lines per usage file that repeat the line before, over both senders."""
    columns = ["file_path", "line_no", "line"]
    return A.repeated_lines(usage_lines(spark, data_dir).select(columns).union(
        read_table(spark, data_dir, "resent_lines").select(columns)))


def request_latency(spark, data_dir):
    """Time from each request's poll to its last accepted chunk."""
    requests = Q.decode_requests(polls(spark, data_dir), keep=["poll_id", "received_at"])
    return A.request_latency(requests, read_table(spark, data_dir, "archive_receipts"))


def filter_reporting_interval(spark, data_dir, start="2020-01-01", unit: str = "Month", duration: int = 1):
    """Fact rows whose usage date lies in one reporting interval."""
    return interval_filter(usage_fact(spark, data_dir), start, unit, duration)


# ----------------------------------------------------------------- requests
def polls(spark, data_dir):
    """Request polls as received."""
    return read_table(spark, data_dir, "request_polls")


def messages(spark, data_dir):
    """Request messages decoded from every poll."""
    return Q.decode_requests(polls(spark, data_dir))


def decode_requests(spark, data_dir):
    """One row per request message, with its six string fields; unparseable bodies go to a reject table."""
    rejected_polls(spark, data_dir).write.parquet(f"{S.new_work_dir(spark, 'decode_requests')}/rejected")
    return messages(spark, data_dir)


def rejected_polls(spark, data_dir):
    """Poll bodies that are not one JSON array, kept rather than lost."""
    return Q.rejected_polls(polls(spark, data_dir)).select("poll_id", "received_at", "body")


def encode_requests(spark, data_dir):
    """Each request rendered as JSON text for the ledger."""
    return Q.encode_requests(messages(spark, data_dir))


def attach_map_id(spark, data_dir):
    """The numeric handle of each request id."""
    return Q.attach_map_id(messages(spark, data_dir))


def request_ledger(spark, data_dir):
    """Append the ledger to a table, then read it back."""
    target = f"{S.new_work_dir(spark, 'request_ledger')}/ledger"
    Q.request_ledger(messages(spark, data_dir)).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def invalid_requests(spark, data_dir):
    """Messages that fail before any lookup, with the reason."""
    return RT.invalid_requests(messages(spark, data_dir))


def _routing_inputs(spark, data_dir):
    fact = usage_fact(spark, data_dir)
    return messages(spark, data_dir), fact, RV.enrollment_resolver(fact), RV.account_resolver(fact)


def route_requests(spark, data_dir):
    """Every valid message with every fact row its identity selects, one fact join for all."""
    return RT.route_requests(*_routing_inputs(spark, data_dir))


def route_requests_in_interval(spark, data_dir):
    """Routing limited to each message's own reporting interval."""
    return RT.route_requests(*_routing_inputs(spark, data_dir), use_interval=True)


def request_row_counts(spark, data_dir):
    """Rows each valid message would receive, zero included."""
    return RT.request_row_counts(*_routing_inputs(spark, data_dir))


def chunk_rows(spark, data_dir, size: int = C.DEFAULT_CHUNK_ROWS):
    """The chunks each message's rows make, from counts alone."""
    return C.chunk_plan(RT.request_row_counts(*_routing_inputs(spark, data_dir)), size)


def export_request_chunks(spark, data_dir, size: int = C.DEFAULT_CHUNK_ROWS):
    """Each message's rows as JSON array chunks of at most ``size`` rows."""
    S.checkpoint_dir(spark)
    return C.export_requests(*_routing_inputs(spark, data_dir), size)


def deliver_chunks(spark, data_dir):
    """Export every request's chunks and send them to a folder consumer; receipts out."""
    out = S.new_work_dir(spark, "deliver_chunks")
    chunks = export_request_chunks(spark, data_dir)
    receipts = f"{out}/receipts"
    send_chunks(chunks, FolderSender(f"{out}/outbox", compress=True)).write.mode("overwrite").parquet(receipts)
    return spark.read.parquet(receipts).drop("sent_at")


def resume_delivery(spark, data_dir, batches: int = 16):
    """Deliver all extracts to storage in two runs, the first stopped half-way; what lies there per message."""
    from meterflow.plans.outbox import deliver_outbox, delivered, write_outbox
    work = S.new_work_dir(spark, "resume_delivery")
    outbox, destination = f"{work}/outbox", f"{work}/destination"
    write_outbox(export_request_chunks(spark, data_dir), outbox, batches)
    deliver_outbox(spark, outbox, destination, list(range(batches // 2)))
    deliver_outbox(spark, outbox, destination, list(range(batches)))
    return (delivered(spark, destination).groupBy("poll_id", "msg_no", "RequestId", "map_id")
            .agg(F.count(F.lit(1)).alias("chunks"),
                 F.sum(F.json_array_length("payload")).cast("bigint").alias("row_count")))


# ------------------------------------------------------------------ receipts
def receipts(spark, data_dir):
    """Delivery receipts logged by the consumer."""
    return read_table(spark, data_dir, "delivery_receipts")


def delivery_progress(spark, data_dir):
    """Per request: chunks acknowledged, rows delivered, failed attempts, time span."""
    return R.delivery_progress(receipts(spark, data_dir))


def undelivered_chunks(spark, data_dir):
    """Chunks never acknowledged successfully, for redelivery."""
    return R.undelivered_chunks(receipts(spark, data_dir))


def request_status(spark, data_dir):
    """One outcome per request id, from validation and receipts."""
    return R.request_status(messages(spark, data_dir), receipts(spark, data_dir)).select("RequestId", "status", "reason")


def audit_log(spark, data_dir):
    """Append received and completed events to an audit table, then read it back."""
    msgs = messages(spark, data_dir)
    statuses = R.request_status(msgs, receipts(spark, data_dir))
    target = f"{S.new_work_dir(spark, 'audit_log')}/audit"
    events = R.audit_events(msgs, statuses)
    events.where(F.col("event") == "received").write.mode("append").parquet(target)
    events.where(F.col("event") == "completed").write.mode("append").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------ text ingest
def usage_lines(spark, data_dir):
    """Raw usage text lines, spread over the cluster if the scan splits too little."""
    return spread(read_table(spark, data_dir, "usage_lines"))


def scan_usage_json(spark, data_dir):
    """Accepted text lines as raw records under the fixed schema."""
    return U.scan_usage_lines(usage_lines(spark, data_dir))


def quarantine_bad_lines(spark, data_dir):
    """Rejected text lines, untouched, with the reason."""
    return U.rejected_lines(U.classify_usage_lines(usage_lines(spark, data_dir)), keep=["file_path", "line_no"])


def scan_tolerant(spark, data_dir):
    """Accepted records out; rejected lines written to a quarantine table."""
    work = S.new_work_dir(spark, "scan_tolerant")
    classified = U.classify_usage_lines(usage_lines(spark, data_dir)).checkpoint(eager=True)
    U.rejected_lines(classified, keep=["file_path", "line_no"]).write.mode("overwrite").parquet(f"{work}/quarantine")
    return U.accepted_records(classified, keep=["file_path", "line_no"])


def scan_json_inferred(spark, data_dir):
    """Text lines read with a schema inferred from the data."""
    return U.read_usage_json_inferred(usage_lines(spark, data_dir))


def ingest_text_run(spark, data_dir):
    """Text lines to the typed fact: quarantine written, typed rows written as Parquet."""
    S.checkpoint_dir(spark)
    work = S.new_work_dir(spark, "ingest_text_run")
    classified = U.classify_usage_lines(usage_lines(spark, data_dir)).checkpoint(eager=True)
    U.rejected_lines(classified, keep=["file_path", "line_no"]).write.mode("overwrite").parquet(f"{work}/quarantine")
    typed = normalize(U.accepted_records(classified, keep=["file_path", "line_no"]), keep=["file_path", "line_no"])
    typed.write.mode("overwrite").parquet(f"{work}/fact")
    return spark.read.parquet(f"{work}/fact")


def run_manifest(spark, data_dir):
    """Slices, files and bytes of each delivery run from the landing listing."""
    return manifest(read_table(spark, data_dir, "run_files"))


# --------------------------------------------------------------- snapshots
def scan_snapshot(spark, data_dir):
    """Write a snapshot of the whole fact, then read the fact back from storage."""
    S.configure(spark)
    store = SnapshotStore(spark, S.new_work_dir(spark, "scan_snapshot"))
    store.write(usage_fact(spark, data_dir), "all", 1)
    return store.snapshot("all", 1).fact.select(*STORED_COLUMNS)


def _written_counts(store: SnapshotStore, run_id: str, version: int) -> DataFrame:
    snap = store.snapshot(run_id, version)
    spark = store.spark
    rows = [("fact", snap.fact.count()), ("enrollment_resolver", snap.enrollments.count()),
            ("account_resolver", snap.accounts.count())]
    return S.rows_frame(spark, rows, _COUNT_SCHEMA)


def write_snapshot(spark, data_dir):
    """Write one version twice in a row; counts read back after the second write."""
    S.configure(spark)
    store = SnapshotStore(spark, S.new_work_dir(spark, "write_snapshot"))
    fact = usage_fact(spark, data_dir)
    store.write(fact, "all", 1)
    store.write(fact, "all", 1)
    return _written_counts(store, "all", 1)


def register_views(spark, data_dir):
    """Register a version's tables as global views and count them from another session."""
    S.configure(spark)
    store = SnapshotStore(spark, S.new_work_dir(spark, "register_views"))
    store.write(usage_fact(spark, data_dir), "all", 1)
    views = store.register_views("all", 1)
    other = spark.newSession()
    rows = [(t, other.table(f"global_temp.{v}").count()) for t, v in views.items()]
    return S.rows_frame(spark, rows, _COUNT_SCHEMA)


def _clustered(spark, data_dir, n: int) -> DataFrame:
    path = f"{S.new_work_dir(spark, 'clustered')}/fact"
    L.write_clustered(usage_fact(spark, data_dir), path, n)
    return L.read_with_position(spark, path)


def cluster_by_subscription(spark, data_dir, n: int = 158):
    """Per subscription, its rows and how many partitions of the clustered layout hold them."""
    return L.partitions_per_subscription(_clustered(spark, data_dir, n))


def sort_by_ingest_time(spark, data_dir, n: int = 158):
    """Per subscription, rows out of ingest-time order within their partition of the clustered layout."""
    return L.ingest_order_violations(_clustered(spark, data_dir, n))


def cover_usage(spark, data_dir, buckets: int = 158):
    """The fact written as a subscription-bucketed covering copy, read back."""
    S.configure(spark)
    work = S.new_work_dir(spark, "cover_usage")
    name = L.table_name(work, "fact", "cover")
    L.cover_usage(usage_fact(spark, data_dir), name, f"{work}/fact", buckets)
    return spark.table(name)


def _cover_resolver(spark, data_dir, owner: str, buckets: int = 16):
    work = S.new_work_dir(spark, f"cover_{owner}")
    name = L.table_name(work, owner, "cover")
    L.write_cover(RV.owner_resolver(usage_fact(spark, data_dir), owner), name, f"{work}/resolver", owner, buckets)
    return spark.table(name)


def cover_enrollment_resolver(spark, data_dir):
    """The enrollment resolver written as an enrollment-bucketed copy, read back."""
    return _cover_resolver(spark, data_dir, "EnrollmentId")


def cover_account_resolver(spark, data_dir):
    """The account resolver written as an account-bucketed copy, read back."""
    return _cover_resolver(spark, data_dir, "AccountId")


def rebuild_cover(spark, data_dir, buckets: int = 158):
    """Cover the earliest run, then rebuild the same name from the latest run."""
    S.configure(spark)
    raw = raw_usage(spark, data_dir)
    first, last = raw.agg(F.min("run_id"), F.max("run_id")).first()
    work = S.new_work_dir(spark, "rebuild_cover")
    name = L.table_name(work, "fact", "cover")
    L.cover_usage(normalize(raw.where(F.col("run_id") == first)), name, f"{work}/fact", buckets)
    L.cover_usage(normalize(raw.where(F.col("run_id") == last)), name, f"{work}/fact", buckets)
    return spark.table(name)


def cache_snapshot(spark, data_dir):
    """Publish two versions; keep the live one cached and release the retired one."""
    S.configure(spark)
    raw = raw_usage(spark, data_dir)
    store = SnapshotStore(spark, S.new_work_dir(spark, "cache_snapshot"))
    first, last = raw.agg(F.min("run_id"), F.max("run_id")).first()
    build_and_publish(store, normalize(raw.where(F.col("run_id") == first)), first, 1)
    store.cache((first, 1))
    build_and_publish(store, normalize(raw.where(F.col("run_id") == last)), last, 1)
    live = store.live()
    store.cache(live, retire=(first, 1))
    rows = []
    for t in ("fact", "enrollment_resolver", "account_resolver"):
        for run_id in sorted({first, last}):
            name = store.name(t, run_id, 1)
            rows.append((t, run_id, spark.catalog.isCached(name), store.table(t, run_id, 1).count()))
    return S.rows_frame(spark, rows, _CACHE_SCHEMA)


def live_snapshot(spark, data_dir):
    """The version readers must use: greatest run, then greatest version."""
    return P.live_snapshot(read_table(spark, data_dir, "snapshot_publications"))


def publish_snapshot(spark, data_dir):
    """The publication log replayed: the live version after each publication."""
    return P.publication_replay(read_table(spark, data_dir, "snapshot_publications"))


def expire_snapshots(spark, data_dir, pinned: tuple[str, ...] = ()):
    """The state of every published version: live, previous, pinned or expired.

    ``SnapshotStore.expire`` also removes the data of expired versions that it wrote.
    """
    return P.version_states(read_table(spark, data_dir, "snapshot_publications"), pinned)


# ------------------------------------------------------------ refresh, serve
def refresh_snapshot(spark, data_dir):
    """Refresh from the newest run and return the published fact, read from storage."""
    from meterflow.plans.refresh import refresh_run
    S.configure(spark)
    raw = raw_usage(spark, data_dir)
    newest = raw.agg(F.max("run_id")).first()[0]
    store = SnapshotStore(spark, S.new_work_dir(spark, "refresh_snapshot"))
    refresh_run(store, raw.where(F.col("run_id") == newest), newest)
    return store.pin().fact.select(*STORED_COLUMNS)


def refresh_runs_in_order(spark, data_dir):
    """Refresh every run in ascending order and report what each built."""
    from meterflow.plans.refresh import refresh_report, refresh_runs_in_order as refresh_all
    S.configure(spark)
    raw = raw_usage(spark, data_dir)
    runs = [r[0] for r in raw.select("run_id").distinct().collect()]
    store = SnapshotStore(spark, S.new_work_dir(spark, "refresh_runs_in_order"))
    snapshots = refresh_all(store, raw, runs)
    return refresh_report(snapshots)


def serve_request_batch(spark, data_dir, use_interval: bool = False):
    """Serve all polls as one batch against a snapshot of every usage record."""
    from meterflow.plans.serve import STATUS_COLUMNS, serve_batch
    S.configure(spark)
    work = S.new_work_dir(spark, "serve_request_batch")
    store = SnapshotStore(spark, f"{work}/store")
    raw = raw_usage(spark, data_dir)
    top = raw.agg(F.max("run_id")).first()[0] or "0000000000"
    build_and_publish(store, normalize(raw), top)
    return serve_batch(spark, polls(spark, data_dir), 0, store, f"{work}/out",
                       use_interval=use_interval).select(*STATUS_COLUMNS)


def serve_reporting_intervals(spark, data_dir):
    """Serve all polls, each request limited to its own reporting interval."""
    return serve_request_batch(spark, data_dir, use_interval=True)


def serve_while_refreshing(spark, data_dir):
    """Answer each poll from the snapshot version that was live when it arrived."""
    from meterflow.plans.service import serve_while_refreshing as serve_all
    S.configure(spark)
    work = S.new_work_dir(spark, "serve_while_refreshing")
    answers = serve_all(SnapshotStore(spark, f"{work}/store"), raw_usage(spark, data_dir),
                        read_table(spark, data_dir, "snapshot_publications"), polls(spark, data_dir), f"{work}/out")
    return S.rows_frame(spark, [], _ANSWER_SCHEMA) if answers is None else answers


def renew_extracts(spark, data_dir):
    """Refresh the two newest runs and deliver anew the extracts that differ between them."""
    from meterflow.plans.refresh import refresh_runs_in_order as refresh_all
    from meterflow.plans.renewal import renew_extracts as renew
    S.configure(spark)
    work = S.new_work_dir(spark, "renew_extracts")
    raw = raw_usage(spark, data_dir)
    runs = [r[0] for r in raw.select("run_id").distinct().orderBy(F.desc("run_id")).limit(2).collect()]
    if not runs:
        return S.rows_frame(spark, [], _RENEWED_SCHEMA)
    snapshots = refresh_all(SnapshotStore(spark, f"{work}/store"), raw, runs)
    old = snapshots[0] if len(snapshots) > 1 else None
    return renew(messages(spark, data_dir), old, snapshots[-1], work, f"{work}/delivered")


def erase_subscription(spark, data_dir, subscription_id: int = DEFAULT_SUBSCRIPTION):
    """Store every run, remove one subscription from all of them, and report what is left."""
    from meterflow.plans.refresh import refresh_report, refresh_runs_in_order as refresh_all
    S.configure(spark)
    raw = raw_usage(spark, data_dir)
    store = SnapshotStore(spark, S.new_work_dir(spark, "erase_subscription"))
    runs = [r[0] for r in raw.select("run_id").distinct().collect()]
    refresh_all(store, raw, runs)
    removed = S.rows_frame(spark, list(store.erase_subscription(subscription_id).items()), _ERASED_SCHEMA)
    if not runs:
        return removed.selectExpr("*", "0L AS fact_rows", "0L AS enrollment_pairs", "0L AS account_pairs")
    left = refresh_report([store.snapshot(*latest) for latest in store.latest_versions().items()])
    return removed.join(left, "run_id", "left").na.fill(0)
