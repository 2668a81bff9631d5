-- One outcome per request id: invalid first message, undelivered chunk, or success.
WITH v AS (
  SELECT *, CASE WHEN NOT coalesce(RequestIdentityType IN ('SubscriptionId', 'AccountId', 'EnrollmentId'), false)
                 THEN 'unknown_identity_type'
                 WHEN {int_text:Id:BIGINT} IS NULL THEN 'invalid_id' END AS invalid_reason
  FROM messages WHERE RequestId IS NOT NULL
), firsts AS (
  SELECT RequestId, poll_id AS first_poll_id, invalid_reason FROM (
    SELECT *, row_number() OVER (PARTITION BY RequestId ORDER BY poll_id, msg_no) AS rn FROM v) WHERE rn = 1
), r AS (SELECT DISTINCT * FROM delivery_receipts),
ch AS (SELECT RequestId, chunk_no, bool_or(ok) AS delivered FROM r GROUP BY RequestId, chunk_no),
agg AS (SELECT RequestId, max(chunk_no) AS last_chunk,
               count(*) FILTER (WHERE delivered AND chunk_no >= 0) AS ok_chunks FROM ch GROUP BY RequestId)
SELECT f.RequestId,
  CASE WHEN f.invalid_reason IS NOT NULL OR (a.last_chunk IS NOT NULL AND a.ok_chunks < a.last_chunk + 1)
       THEN 'FAILURE' ELSE 'SUCCESS' END AS status,
  coalesce(f.invalid_reason, CASE WHEN a.last_chunk IS NOT NULL AND a.ok_chunks < a.last_chunk + 1
                                  THEN 'undelivered' END) AS reason
FROM firsts f LEFT JOIN agg a USING (RequestId)
