"""Owner-to-subscription resolvers and subscription profiles.

A resolver holds the distinct ``(owner, SubscriptionId)`` pairs of a fact,
nulls included as values.  It turns an enrollment or account into the
subscriptions seen under it; the relation is many-to-many because a
subscription can move between owners.  Distinct runs with map-side partial
aggregation, so a hot subscription never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.schema import SUBSCRIPTION


def owner_resolver(fact: DataFrame, owner: str) -> DataFrame:
    """Distinct ``(owner, SubscriptionId)`` pairs of the fact."""
    return fact.select(owner, SUBSCRIPTION).distinct()


def enrollment_resolver(fact: DataFrame) -> DataFrame:
    return owner_resolver(fact, "EnrollmentId")


def account_resolver(fact: DataFrame) -> DataFrame:
    return owner_resolver(fact, "AccountId")


def multi_owner_subscriptions(enrollments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Subscriptions seen under more than one enrollment or account.

    Built from the two resolvers (already distinct pairs), so counting is a
    plain count per subscription.
    """
    def owners(resolver: DataFrame, owner: str, name: str) -> DataFrame:
        return (resolver.where(F.col(SUBSCRIPTION).isNotNull() & F.col(owner).isNotNull())
                .groupBy(SUBSCRIPTION).agg(F.count(F.lit(1)).alias(name)))

    e = owners(enrollments, "EnrollmentId", "enrollment_count")
    a = owners(accounts, "AccountId", "account_count")
    both = e.join(a, SUBSCRIPTION, "full_outer")
    return (both.select(SUBSCRIPTION,
                        F.coalesce("enrollment_count", F.lit(0)).cast("bigint").alias("enrollment_count"),
                        F.coalesce("account_count", F.lit(0)).cast("bigint").alias("account_count"))
            .where((F.col("enrollment_count") > 1) | (F.col("account_count") > 1)))


def subscription_row_counts(fact: DataFrame) -> DataFrame:
    """Rows per subscription (null is one group), partially aggregated map side."""
    return fact.groupBy(SUBSCRIPTION).agg(F.count(F.lit(1)).alias("row_count"))


def hot_subscriptions(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Subscriptions holding at least ``share`` of all fact rows.

    Counts are exact (well inside any estimate's error bound) and come from a
    partial aggregation, so the hot keys this looks for cannot skew it.  The
    total is a scalar subquery; nothing reaches the driver.
    """
    counts = subscription_row_counts(fact)
    total = counts.select(F.sum("row_count")).scalar()
    return (counts.where(F.col(SUBSCRIPTION).isNotNull() & (F.col("row_count") >= F.lit(share) * total))
            .select(SUBSCRIPTION, F.col("row_count").cast("bigint").alias("approx_rows")))
