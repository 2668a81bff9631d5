"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: documents start in hashed shards, and linked ones move
to the shard that holds most of their neighbours, as far as its quota allows.  As
all documents with the same text are neighbours of each other, they move as one.
Groups that a full shard refuses move on to one with room, until every group
that still fits somewhere has a shard.  Documents without links fill what is left,
so that shard sizes differ by one row at most.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.ordering import checksum, numbered
from meterflow.llm.storage import written

LAW = "rows"
ID_BYTES = 8
LARGE = 20            # a group is large if it takes more than this part of a shard; few can be
PACKED_ONCE = 10_000  # groups that are packed one by one at the end, at most
QUEUE = 256           # groups with the same wish are let in by so many parts


def shard_rows(docs: DataFrame) -> DataFrame:
    """The narrow rows that are sharded: documents with equal texts share a ``link``.

    ``size`` is the UTF-8 length of the text plus 8 bytes for the id.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + ID_BYTES).cast("long").alias("size"),
                       checksum().alias("text_crc32"), F.xxhash64(text).alias("link"))


def _literal(values: list[int]) -> Column:
    return F.array(*[F.lit(int(v)).cast("long") for v in values])


def _chance(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 20)) / (1 << 20)


def pack(groups: list[tuple[int, int, list[int]]], room: list[int]) -> list[tuple[int, list[int], list[float]]]:
    """Shards for each group of ``(link, members, nearest shards)``, the largest first; ``room`` shrinks.

    A group gets the nearest shard that it fits in, else the one with the most
    room.  One that fits in no shard is cut over as few as hold it; the last
    numbers say up to which share of its rows each shard takes.
    """
    found = []
    for link, members, nearest in sorted(groups, key=lambda g: (-g[1], g[0])):
        by_room = sorted(range(len(room)), key=lambda j: -room[j])
        whole = next((j for j in [*nearest, by_room[0]] if room[j] >= members), None)
        chosen, cuts, left = [], [], members
        for j in by_room if whole is None else [whole]:
            part = min(left, room[j])
            if part:
                left -= part
                room[j] -= part
                chosen.append(j)
                cuts.append(1 - left / members)
        found.append((link, chosen, cuts))
    return found


def propagate(linked: DataFrame, room: list[int]) -> DataFrame:
    """``link``, ``shards`` and ``cuts`` (see ``pack``) of every group of two rows or more.

    ``room`` has the rows that each shard may take.  Groups that take much of a
    shard are few, and are packed first.  The others ask for the shard that holds
    most of them, later for any with room, and are let in part by part while
    it lasts.  What is collected is bounded: a few numbers per shard, the large
    groups and the last ``PACKED_ONCE``.
    """
    spark, shards, room = linked.sparkSession, len(room), list(room)
    start = F.pmod(F.xxhash64("doc_id", "link"), F.lit(shards)).cast("int").alias("shard")
    held = linked.where("link is not null").select("link", start).groupBy("link", "shard").agg(F.count("*").alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct("n", F.hash("link", "shard").alias("tie"), "shard")), asc=False)
    groups = held.groupBy("link").agg(F.sum("n").alias("members"), ordered["shard"].alias("nearest")).where("members > 1")
    waiting = written(groups, "shard_groups")

    def packed(few: DataFrame) -> DataFrame:
        rows = pack([tuple(r) for r in few.select("link", "members", "nearest").collect()], room)
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.list_(pa.int32()), pa.list_(pa.float64())))]
        return spark.createDataFrame(pa.table(columns, ["link", "shards", "cuts"]), "link long, shards array<int>, cuts array<double>")

    large = max(math.ceil(sum(room) / shards / LARGE), 1)
    settled = packed(waiting.where(F.col("members") > large))
    waiting, turn = waiting.where(F.col("members") <= large), 0
    while waiting.count() > PACKED_ONCE and sum(room):
        upto = [sum(room[:j + 1]) / sum(room) for j in range(shards)]
        open_shards = F.array(*[F.lit(r > 0) for r in room])
        near = F.get(F.filter("nearest", lambda s: F.get(open_shards, s)), F.lit(0)) if not turn else F.lit(None)
        any_open = F.size(F.filter(F.array(*map(F.lit, upto)), lambda u: u <= _chance("link", F.lit(turn)))).cast("int")
        asking = waiting.withColumn("wish", F.coalesce(near, any_open)).withColumn(
            "queue", F.pmod(F.xxhash64("link", F.lit(-1 - turn)), F.lit(QUEUE)))
        let_in = [0] * shards
        for j, queue, n in sorted(map(tuple, asking.groupBy("wish", "queue").agg(F.sum("members")).collect())):
            if let_in[j] >= 0 and n <= room[j]:
                room[j] -= n
                let_in[j] = queue + 1
            elif let_in[j] >= 0:
                let_in[j] = -1 - let_in[j]  # closed for this turn
        admitted = F.col("queue") < F.get(_literal([n if n >= 0 else -1 - n for n in let_in]), F.col("wish"))
        asking = written(asking.withColumn("admitted", admitted), "shard_wishes")
        settled = settled.union(asking.where("admitted").select("link", F.array("wish"), F.array(F.lit(1.0))))
        waiting, turn = asking.where("not admitted").select("link", "members", "nearest"), turn + 1
    return settled.union(packed(waiting))


def assign_shards(rows: DataFrame, shards: int = 24) -> DataFrame:
    """``rows`` with ``law``, ``shard`` (from 0), ``slot`` (from 0, without gaps in a shard) and ``grown_shard`` (null).

    Row counts of shards differ by one at most.  ``rows`` has ``doc_id``,
    ``size``, ``text_crc32`` and ``link``; rows with the same non-null ``link``
    belong together.  Repeated rows are rows of their own.  An empty table
    gives an empty result.
    """
    rows = written(rows, "shard_rows")
    total = rows.count()
    room = [total // shards + (j < total % shards) for j in range(shards)]
    groups = written(propagate(rows, room), "shard_homes")
    part = F.size(F.filter("cuts", lambda cut: cut <= _chance("doc_id", "size", "link")))
    settled = rows.join(groups, "link").select(*rows.columns, F.get("shards", part).alias("shard"))
    alone = rows.join(groups, "link", "left_anti").select(*rows.columns, F.lit(shards).alias("shard"))
    lanes = numbered(settled.unionByName(alone), ["shard"], ["link", "doc_id"], "place")
    lanes = lanes.withColumnRenamed("shard", "lane")
    counts = dict(settled.groupBy("shard").count().collect())
    kept = [min(counts.get(j, 0), room[j]) for j in range(shards)]
    over = [counts.get(j, 0) - kept[j] for j in range(shards)]
    unlinked = total - sum(counts.values())
    # rows without a place wait in one line: the unlinked ones, then what is over in each shard
    waiting = F.col("place") - F.get(_literal(kept + [0]), F.col("lane")) + F.get(
        _literal([unlinked + sum(over[:j]) for j in range(shards)] + [0]), F.col("lane"))
    free = [sum(room[:j]) - sum(kept[:j]) for j in range(shards + 1)]  # free places before each shard
    last = F.array_position(F.transform(_literal(free[1:]), lambda upto: upto > waiting), F.lit(True)) - 1
    seated = F.col("place") < F.get(_literal(kept + [0]), F.col("lane"))
    placed = lanes.withColumn("waiting", waiting).withColumn("seated", seated).withColumn(
        "shard", F.when(F.col("seated"), F.col("lane")).otherwise(last).cast("int"))
    slot = F.when(F.col("seated"), F.col("place")).otherwise(
        F.col("waiting") - F.get(_literal(free), F.col("shard")) + F.get(_literal(kept), F.col("shard")))
    return placed.select("doc_id", "size", "text_crc32", F.lit(LAW).alias("law"), "shard",
                         slot.cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "link")
