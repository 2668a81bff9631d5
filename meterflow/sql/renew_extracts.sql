-- Valid messages whose extract differs between the two newest runs, rows compared as a multiset.
WITH runs AS (
  SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS age FROM (SELECT DISTINCT run_id FROM fact)
), stored AS (
  SELECT runs.age, fact.* FROM fact JOIN runs ON runs.run_id = fact.run_id WHERE runs.age <= 2
), valid AS (
  SELECT poll_id, msg_no, RequestId, RequestIdentityType AS kind, {int_text:Id:BIGINT} AS id FROM messages
  WHERE coalesce(RequestIdentityType IN ('SubscriptionId', 'AccountId', 'EnrollmentId'), false) AND {int_text:Id:BIGINT} IS NOT NULL
), pairs AS (
  SELECT poll_id, msg_no, age, id AS sub FROM valid, (VALUES (1), (2)) ages(age) WHERE kind = 'SubscriptionId'
  UNION ALL
  SELECT DISTINCT poll_id, msg_no, age, SubscriptionId FROM valid JOIN stored ON EnrollmentId = id WHERE kind = 'EnrollmentId'
  UNION ALL
  SELECT DISTINCT poll_id, msg_no, age, SubscriptionId FROM valid JOIN stored ON AccountId = id WHERE kind = 'AccountId'
), extracts AS (
  SELECT poll_id, msg_no, {stored}, count(*) FILTER (p.age = 2) AS old_rows, count(*) FILTER (p.age = 1) AS new_rows
  FROM pairs p JOIN stored s ON s.age = p.age AND s.SubscriptionId = p.sub GROUP BY ALL
), totals AS (
  SELECT poll_id, msg_no, sum(old_rows)::BIGINT AS old_rows, sum(new_rows)::BIGINT AS new_rows, bool_or(old_rows <> new_rows) AS differ
  FROM extracts GROUP BY poll_id, msg_no
)
SELECT v.poll_id, v.msg_no, v.RequestId, t.old_rows, t.new_rows
FROM valid v JOIN totals t ON t.poll_id = v.poll_id AND t.msg_no = v.msg_no WHERE t.differ
