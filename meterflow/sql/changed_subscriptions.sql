-- Subscriptions whose rows, repeats counted, differ between the two greatest runs.
WITH runs AS (
  SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS age FROM (SELECT DISTINCT run_id FROM fact)
), new_rows AS (
  SELECT {stored} FROM fact WHERE run_id = (SELECT run_id FROM runs WHERE age = 1) AND SubscriptionId IS NOT NULL
), old_rows AS (
  SELECT {stored} FROM fact WHERE run_id = (SELECT run_id FROM runs WHERE age = 2) AND SubscriptionId IS NOT NULL
), differing AS (
  SELECT SubscriptionId FROM (SELECT * FROM new_rows EXCEPT ALL SELECT * FROM old_rows)
  UNION SELECT SubscriptionId FROM (SELECT * FROM old_rows EXCEPT ALL SELECT * FROM new_rows)
), counted AS (
  SELECT SubscriptionId, (SELECT count(*) FROM old_rows o WHERE o.SubscriptionId = d.SubscriptionId) AS old_rows,
    (SELECT count(*) FROM new_rows n WHERE n.SubscriptionId = d.SubscriptionId) AS new_rows FROM differing d
)
SELECT SubscriptionId, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
  old_rows, new_rows FROM counted
