"""Extract lookups: all usage of one subscription, account or enrollment.

An owner lookup returns every fact row of every subscription that appears
under that owner, including rows the subscription recorded under other owners
or with a null owner; rows with a null ``SubscriptionId`` are never returned.
``strict_owner`` additionally requires the row's own owner column to match.

A stored fact lies in partitions by a hash of its subscription, in a column
whose name tells their number (``subscription_part_of_158``).  Lookups and
joins on such a fact also compare that column, so Spark reads only the
partitions that hold wanted subscriptions, however many are wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.schema import SERVED_COLUMNS, SUBSCRIPTION

PART_PREFIX = "subscription_part_of_"


def project_extract(df: DataFrame, prefix: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The 45 served columns, ``EnrollmentId`` first, after any ``prefix``."""
    return df.select(*[F.col(c) for c in prefix], *[F.col(c) for c in SERVED_COLUMNS])


def subscription_part(subscription: Column, parts: int) -> Column:
    """The partition, out of ``parts``, that stores a subscription's rows."""
    return F.pmod(F.hash(subscription), F.lit(parts))


def part_column(fact: DataFrame) -> str | None:
    """The column that a stored fact is partitioned by; None for any other fact."""
    return next((c for c in fact.columns if c.startswith(PART_PREFIX)), None)


def usage_by_subscription(fact: DataFrame, subscription_id: int) -> DataFrame:
    wanted = F.lit(subscription_id).cast("bigint")
    rows = fact.where(F.col(SUBSCRIPTION) == wanted)
    part = part_column(fact)
    if part:
        rows = rows.where(F.col(part) == subscription_part(wanted, int(part.removeprefix(PART_PREFIX))))
    return project_extract(rows)


def resolve_subscriptions(resolver: DataFrame, owner: str, owner_id: int) -> DataFrame:
    """Distinct non-null subscriptions seen under one owner."""
    return (resolver.where((F.col(owner) == F.lit(owner_id).cast("bigint")) & F.col(SUBSCRIPTION).isNotNull())
            .select(SUBSCRIPTION).distinct())


def join_subscriptions(rows: DataFrame, wanted: DataFrame, how: str = "inner", also: tuple[str, ...] = (),
                       tasks: int | None = None) -> DataFrame:
    """Join ``rows`` of a fact with ``wanted`` on their subscription.

    For a stored fact the join compares the partition column too.  Spark prunes
    partitions at run time when the other side of a join is filtered; the
    condition on ``wanted``, true for every subscription, is that filter.

    Columns in ``also`` have to be equal too.  With ``tasks`` both sides are dealt
    out over that many.
    """
    part = part_column(rows)
    keys = [*[part] * bool(part), SUBSCRIPTION, *also]
    if part:
        parts = int(part.removeprefix(PART_PREFIX))
        wanted = wanted.withColumn(part, subscription_part(F.col(SUBSCRIPTION), parts)).where(F.col(part) < parts)
    if tasks:
        rows, wanted = rows.repartition(tasks, *keys), wanted.repartition(tasks, *keys)
    return rows.join(wanted, keys, how)


def usage_by_owner(fact: DataFrame, resolver: DataFrame, owner: str, owner_id: int,
                   strict_owner: bool = False) -> DataFrame:
    """All usage of the subscriptions seen under one enrollment or account.

    The ids of one owner's subscriptions go to every task, so the rows of a
    large subscription are not gathered in one.
    """
    rows = join_subscriptions(fact, F.broadcast(resolve_subscriptions(resolver, owner, owner_id)), "left_semi")
    if strict_owner:
        rows = rows.where(F.col(owner) == F.lit(owner_id).cast("bigint"))
    return project_extract(rows)
