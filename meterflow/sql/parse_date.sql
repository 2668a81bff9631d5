-- Billing month and usage date as UTC calendar dates.
SELECT BillingMonthdt, UsageDatedt FROM fact
