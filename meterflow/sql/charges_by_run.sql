-- Charges of each run per enrollment and billing month.
SELECT run_id, EnrollmentId, BillingMonth, count(*) AS usage_rows,
  sum(TotalCharges) AS total_charges, sum(USDTotalCharges) AS usd_total_charges
FROM fact GROUP BY run_id, EnrollmentId, BillingMonth
