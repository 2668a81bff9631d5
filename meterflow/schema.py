"""Column specifications of the usage data model.

A usage record has 45 flat, nullable fields.  Raw records arrive as JSON text
whose field types are fixed (no inference); the typed fact converts 21 of them
(ids to integers, prices to doubles, times to timestamps and dates).  Both keep
the same names, stored in ASCII order.  Extracts serve the same 45 columns with
``EnrollmentId`` moved to the front.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw JSON field names and types, in stored order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("AccountId", T.StringType()),
    ("AdditionalInfo", T.StringType()),
    ("BCToUSDExchangeRate", T.StringType()),
    ("BillableItemId", T.LongType()),
    ("BillingMonth", T.StringType()),
    ("BillingMonthdt", T.StringType()),
    ("ChannelType", T.StringType()),
    ("ConsumedService", T.StringType()),
    ("ConsumedServiceId", T.LongType()),
    ("DepartmentId", T.StringType()),
    ("EnrollmentId", T.StringType()),
    ("EnrollmentNumber_Hie", T.StringType()),
    ("EnrollmentNumber_UST", T.StringType()),
    ("InstanceName", T.StringType()),
    ("IsMonetaryCommitmentService", T.BooleanType()),
    ("MeterId", T.StringType()),
    ("MeterResourceId", T.StringType()),
    ("OfferId", T.StringType()),
    ("PartnerId", T.StringType()),
    ("ResourceGroup", T.StringType()),
    ("ResourceLocationId", T.LongType()),
    ("ResourceLocationNormalized", T.StringType()),
    ("ResourceType", T.StringType()),
    ("ServiceInfo1", T.StringType()),
    ("ServiceInfo2", T.StringType()),
    ("Sku", T.StringType()),
    ("SourceRegion", T.StringType()),
    ("StoreServiceIdentifier", T.StringType()),
    ("SubscriptionGuid", T.StringType()),
    ("SubscriptionId", T.StringType()),
    ("Tags", T.StringType()),
    ("TotalCharges", T.DoubleType()),
    ("USDTotalCharges", T.DoubleType()),
    ("UnitPrice", T.StringType()),
    ("UnitPriceUSD", T.StringType()),
    ("UnitPrice_Scaled", T.StringType()),
    ("UnitPrice_ScaledUSD", T.StringType()),
    ("UsageDate", T.StringType()),
    ("UsageDatedt", T.StringType()),
    ("maxUsageTime", T.StringType()),
    ("maxVortexIngestTime", T.StringType()),
    ("minUsageTime", T.StringType()),
    ("minVortexIngestTime", T.StringType()),
    ("resourceUnits", T.DoubleType()),
    ("resourceUnits_Scaled", T.DoubleType()),
]

RAW_USAGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

STORED_COLUMNS: list[str] = [n for n, _ in RAW_FIELDS]

# How each converted field is typed; every other field passes through.
LONG_ID_COLUMNS = ["AccountId", "BillingMonth", "DepartmentId", "EnrollmentId",
                   "MeterId", "PartnerId", "SubscriptionId"]
NARROW_INT_COLUMNS = ["ConsumedServiceId", "ResourceLocationId"]
INT_TEXT_COLUMNS = ["UsageDate"]
DOUBLE_TEXT_COLUMNS = ["BCToUSDExchangeRate", "UnitPrice", "UnitPriceUSD",
                       "UnitPrice_Scaled", "UnitPrice_ScaledUSD"]
TIMESTAMP_TEXT_COLUMNS = ["minUsageTime", "minVortexIngestTime", "maxVortexIngestTime"]
DATE_TEXT_COLUMNS = ["BillingMonthdt", "UsageDatedt"]
# Fields that are typed from their own value (``maxUsageTime`` comes from the usage date).
CONVERTED_COLUMNS = [*LONG_ID_COLUMNS, *NARROW_INT_COLUMNS, *INT_TEXT_COLUMNS, *DOUBLE_TEXT_COLUMNS,
                     *TIMESTAMP_TEXT_COLUMNS, *DATE_TEXT_COLUMNS]

_TYPED_OVERRIDES: dict[str, T.DataType] = {
    **{c: T.LongType() for c in LONG_ID_COLUMNS},
    **{c: T.IntegerType() for c in NARROW_INT_COLUMNS + INT_TEXT_COLUMNS},
    **{c: T.DoubleType() for c in DOUBLE_TEXT_COLUMNS},
    **{c: T.TimestampType() for c in TIMESTAMP_TEXT_COLUMNS + ["maxUsageTime"]},
    **{c: T.DateType() for c in DATE_TEXT_COLUMNS},
}

TYPED_FIELDS: list[tuple[str, T.DataType]] = [
    (n, _TYPED_OVERRIDES.get(n, t)) for n, t in RAW_FIELDS
]
TYPED_USAGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TYPED_FIELDS])

SERVED_COLUMNS: list[str] = ["EnrollmentId"] + [c for c in STORED_COLUMNS if c != "EnrollmentId"]

SUBSCRIPTION = "SubscriptionId"
OWNER_COLUMNS = ("EnrollmentId", "AccountId")
INGEST_TIME = "maxVortexIngestTime"

# Request messages: six string fields.
REQUEST_FIELDS = ["RequestId", "RequestIdentityType", "Id", "ReportingIntervalStart",
                  "ReportingTimeIntervalType", "ReportingIntervalDuration"]
REQUEST_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in REQUEST_FIELDS])

# Identity types a request may name, matched exactly (case and spaces matter).
IDENTITY_TYPES = ("SubscriptionId", "AccountId", "EnrollmentId")
# Reporting interval units.
INTERVAL_UNITS = ("Day", "Week", "Month", "Year")
