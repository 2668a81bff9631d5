-- A received event per message and a completed event per request status.
WITH firsts AS (
  SELECT RequestId, poll_id FROM (
    SELECT *, row_number() OVER (PARTITION BY RequestId ORDER BY poll_id, msg_no) AS rn FROM messages
    WHERE RequestId IS NOT NULL) WHERE rn = 1
)
SELECT RequestId AS source, 'received' AS event, CAST(NULL AS VARCHAR) AS status, poll_id AS batch_id FROM messages
UNION ALL
SELECT s.RequestId, 'completed', s.status, f.poll_id FROM statuses s JOIN firsts f USING (RequestId)
