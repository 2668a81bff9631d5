-- Every valid message with every fact row its identity selects.
WITH valid AS (
  SELECT poll_id, msg_no, RequestId, RequestIdentityType AS kind, {int_text:Id:BIGINT} AS id FROM messages
), pairs AS (
  SELECT poll_id, msg_no, RequestId, id AS sub FROM valid WHERE kind = 'SubscriptionId' AND id IS NOT NULL
  UNION ALL
  SELECT DISTINCT v.poll_id, v.msg_no, v.RequestId, f.SubscriptionId FROM valid v JOIN fact f
    ON v.kind = 'EnrollmentId' AND f.EnrollmentId = v.id WHERE f.SubscriptionId IS NOT NULL
  UNION ALL
  SELECT DISTINCT v.poll_id, v.msg_no, v.RequestId, f.SubscriptionId FROM valid v JOIN fact f
    ON v.kind = 'AccountId' AND f.AccountId = v.id WHERE f.SubscriptionId IS NOT NULL
)
SELECT poll_id, msg_no, RequestId, {served} FROM pairs JOIN fact ON fact.SubscriptionId = pairs.sub
