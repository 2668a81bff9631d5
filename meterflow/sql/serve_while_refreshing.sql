-- Each message answered from the version that was live when its poll arrived.
WITH published AS (
  SELECT DISTINCT run_id, version, published_at FROM snapshot_publications WHERE run_id IN (SELECT run_id FROM usage_records)
), used AS (
  SELECT p.poll_id, max(struct_pack(run_id := s.run_id, version := s.version)) AS live FROM request_polls p JOIN published s
    ON s.published_at <= greatest(p.received_at, (SELECT min(published_at) FROM published)) GROUP BY p.poll_id
), v AS (
  SELECT m.poll_id, m.msg_no, m.RequestId, u.live.run_id AS run_id, u.live.version AS version, m.RequestIdentityType AS kind, {int_text:Id:BIGINT} AS id,
    CASE WHEN NOT coalesce(m.RequestIdentityType IN ('SubscriptionId', 'AccountId', 'EnrollmentId'), false) THEN 'unknown_identity_type'
         WHEN {int_text:Id:BIGINT} IS NULL THEN 'invalid_id' END AS reason
  FROM messages m JOIN used u ON u.poll_id = m.poll_id
), pairs AS (
  SELECT poll_id, msg_no, run_id, id AS sub FROM v WHERE reason IS NULL AND kind = 'SubscriptionId'
  UNION ALL
  SELECT DISTINCT v.poll_id, v.msg_no, v.run_id, f.SubscriptionId FROM v JOIN fact f ON f.run_id = v.run_id AND f.EnrollmentId = v.id
  WHERE v.reason IS NULL AND v.kind = 'EnrollmentId'
  UNION ALL
  SELECT DISTINCT v.poll_id, v.msg_no, v.run_id, f.SubscriptionId FROM v JOIN fact f ON f.run_id = v.run_id AND f.AccountId = v.id
  WHERE v.reason IS NULL AND v.kind = 'AccountId'
), counts AS (
  SELECT poll_id, msg_no, count(*) AS n FROM pairs p JOIN fact f ON f.run_id = p.run_id AND f.SubscriptionId = p.sub GROUP BY poll_id, msg_no
)
SELECT v.poll_id, v.msg_no, v.RequestId, v.run_id, v.version, CASE WHEN v.reason IS NULL THEN 'SUCCESS' ELSE 'FAILURE' END AS status,
  v.reason, coalesce(c.n, 0) AS row_count
FROM v LEFT JOIN counts c ON c.poll_id = v.poll_id AND c.msg_no = v.msg_no
