-- The typed usage fact over every usage record (DuckDB), written independently
-- of the Spark expressions: integer texts are a sign and ASCII digits in range,
-- decimal texts a number with optional fraction and exponent, time texts
-- yyyy-MM-dd[(T| )HH:mm:ss[.f]][Z|+HH:mm] with no zone meaning UTC.
WITH src AS (
  SELECT *,
    trim(BillingMonthdt, ' ') AS t_bmd, trim(UsageDatedt, ' ') AS t_ud,
    trim(minUsageTime, ' ') AS t_minu, trim(minVortexIngestTime, ' ') AS t_minv,
    trim(maxVortexIngestTime, ' ') AS t_maxv, trim(maxUsageTime, ' ') AS t_maxu
  FROM {source}
), parts AS (
  SELECT *,
    {time_parts:t_bmd:bmd}, {time_parts:t_ud:ud}, {time_parts:t_minu:minu},
    {time_parts:t_minv:minv}, {time_parts:t_maxv:maxv}, {time_parts:t_maxu:maxu}
  FROM src
), typed AS (
  SELECT *,
    {instant:bmd} AS ts_bmd, {instant:ud} AS ts_ud, {instant:minu} AS ts_minu,
    {instant:minv} AS ts_minv, {instant:maxv} AS ts_maxv, {instant:maxu} AS ts_maxu
  FROM parts
)
SELECT
  {int_text:AccountId:BIGINT} AS AccountId,
  AdditionalInfo,
  {dec_text:BCToUSDExchangeRate} AS BCToUSDExchangeRate,
  BillableItemId,
  {int_text:BillingMonth:BIGINT} AS BillingMonth,
  CAST(ts_bmd AS DATE) AS BillingMonthdt,
  ChannelType,
  ConsumedService,
  CASE WHEN ConsumedServiceId BETWEEN -2147483648 AND 2147483647 THEN CAST(ConsumedServiceId AS INTEGER) END AS ConsumedServiceId,
  {int_text:DepartmentId:BIGINT} AS DepartmentId,
  {int_text:EnrollmentId:BIGINT} AS EnrollmentId,
  EnrollmentNumber_Hie,
  EnrollmentNumber_UST,
  InstanceName,
  IsMonetaryCommitmentService,
  {int_text:MeterId:BIGINT} AS MeterId,
  MeterResourceId,
  OfferId,
  {int_text:PartnerId:BIGINT} AS PartnerId,
  ResourceGroup,
  CASE WHEN ResourceLocationId BETWEEN -2147483648 AND 2147483647 THEN CAST(ResourceLocationId AS INTEGER) END AS ResourceLocationId,
  ResourceLocationNormalized,
  ResourceType,
  ServiceInfo1,
  ServiceInfo2,
  Sku,
  SourceRegion,
  StoreServiceIdentifier,
  SubscriptionGuid,
  {int_text:SubscriptionId:BIGINT} AS SubscriptionId,
  Tags,
  TotalCharges,
  USDTotalCharges,
  {dec_text:UnitPrice} AS UnitPrice,
  {dec_text:UnitPriceUSD} AS UnitPriceUSD,
  {dec_text:UnitPrice_Scaled} AS UnitPrice_Scaled,
  {dec_text:UnitPrice_ScaledUSD} AS UnitPrice_ScaledUSD,
  {int_text:UsageDate:INTEGER} AS UsageDate,
  CAST(ts_ud AS DATE) AS UsageDatedt,
  {max_usage_time} AS maxUsageTime,
  ts_maxv AS maxVortexIngestTime,
  ts_minu AS minUsageTime,
  ts_minv AS minVortexIngestTime,
  resourceUnits,
  resourceUnits_Scaled
  {extra_columns}
FROM typed
