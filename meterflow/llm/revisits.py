"""Web archive records: what a "not modified" answer stands for.

A crawler that gets status 304 stores a revisit record without a body.  Each one
is resolved to the latest earlier full response of the same page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import written

#: Headers that a 304 answer may renew; all others stay as the full response had them.
RENEWED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, default port, fragment, tracking parameters or final slash; host in lower case."""
    plain = F.regexp_replace(F.trim(url), r"^(?i)https?://(www\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    asked = F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)="))
    return F.concat(host, path, F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(asked), "&"))).otherwise(""))


def latest_before(records: DataFrame, hours: int = 24) -> DataFrame:
    """``record_id`` of every revisit with ``full_id``, the latest earlier full response of its page, or null.

    As-of join in two steps, so that no task sees all records of a page: inside
    spans of ``hours``, and from each span to the last one before it with a full
    response.  A full response at the same second counts as earlier.
    """
    span = F.floor(F.unix_timestamp("captured_at") / (hours * 3600))
    rows = records.select("record_id", "page", "captured_at", "status", span.alias("span"))
    full = F.when(F.col("status") == 200, F.struct("captured_at", "record_id"))
    ordered = Window.partitionBy("page", "span").orderBy("captured_at", "status", "record_id")
    inside = rows.withColumn("near", F.max(full).over(ordered))
    spans = rows.groupBy("page", "span").agg(F.max(full).alias("last"))
    earlier = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.withColumn("carried", F.max("last").over(earlier)).drop("last")
    return inside.where("status = 304").join(carried, ["page", "span"]).select(
        "record_id", F.coalesce("near", "carried")["record_id"].alias("full_id"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit record with what it stands for.

    ``records``: ``record_id``, ``url``, ``captured_at``, ``status`` (200 or
    304), ``headers`` (map with lower-case names) and ``body``.  ``outcome`` is
    ``resolved``; ``changed`` if both records carry an ``etag`` that differs, or
    no common one and a ``last-modified`` that differs; or ``missing`` without
    an earlier full response.  Only resolved records get ``body`` and merged
    ``headers``, in which a revisit renews the headers it is permitted to.
    Records without url or time are missing; other statuses are ignored.
    Repeated rows count once.
    """
    rows = written(records.where("status in (200, 304)").dropDuplicates(["record_id"]).select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", "status",
        F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"), "body"), "archive")
    links = latest_before(rows.where("page is not null and captured_at is not null"))
    full = rows.where("status = 200").select(F.col("record_id").alias("full_id"), F.col("headers").alias("old"), "body")
    asked = rows.where("status = 304").select("record_id", "page", "captured_at", "headers")
    found = asked.join(links, "record_id", "left").join(full, "full_id", "left")

    def differs(name: str) -> Column:
        return F.col("headers")[name] != F.col("old")[name]

    outcome = F.when(F.col("full_id").isNull(), "missing").when(
        F.coalesce(differs("etag"), differs("last-modified"), F.lit(False)), "changed").otherwise("resolved")
    renewed = F.map_filter("headers", lambda name, _: name.isin(RENEWED_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.map_contains_key(renewed, name)), renewed)
    done = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "page", "captured_at", "outcome", "full_id",
        F.when(done, merged).alias("headers"), F.when(done, F.col("body")).alias("body"))
