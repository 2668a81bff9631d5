-- The 32-bit integer columns of the typed fact.
SELECT ConsumedServiceId, ResourceLocationId, UsageDate FROM fact
