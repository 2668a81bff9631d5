-- The 64-bit integer columns of the typed fact.
SELECT AccountId, BillableItemId, BillingMonth, DepartmentId, EnrollmentId, MeterId, PartnerId, SubscriptionId FROM fact
