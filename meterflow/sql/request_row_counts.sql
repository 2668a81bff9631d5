-- Rows each valid message would receive, zero included.
WITH valid AS (
  SELECT poll_id, msg_no, RequestId, RequestIdentityType AS kind, {int_text:Id:BIGINT} AS id FROM messages
  WHERE coalesce(RequestIdentityType IN ('SubscriptionId', 'AccountId', 'EnrollmentId'), false)
    AND {int_text:Id:BIGINT} IS NOT NULL
), pairs AS (
  SELECT poll_id, msg_no, id AS sub FROM valid WHERE kind = 'SubscriptionId'
  UNION ALL
  SELECT DISTINCT v.poll_id, v.msg_no, f.SubscriptionId FROM valid v JOIN fact f
    ON v.kind = 'EnrollmentId' AND f.EnrollmentId = v.id WHERE f.SubscriptionId IS NOT NULL
  UNION ALL
  SELECT DISTINCT v.poll_id, v.msg_no, f.SubscriptionId FROM valid v JOIN fact f
    ON v.kind = 'AccountId' AND f.AccountId = v.id WHERE f.SubscriptionId IS NOT NULL
), counts AS (
  SELECT poll_id, msg_no, count(*) AS n FROM pairs JOIN fact ON fact.SubscriptionId = pairs.sub GROUP BY poll_id, msg_no
)
SELECT v.poll_id, v.msg_no, v.RequestId, coalesce(c.n, 0) AS row_count
FROM valid v LEFT JOIN counts c ON c.poll_id = v.poll_id AND c.msg_no = v.msg_no
