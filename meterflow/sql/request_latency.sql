-- Per poll and request, the last accepted chunk and the microseconds until then.
WITH asked AS (
  SELECT DISTINCT m.poll_id, m.RequestId, p.received_at FROM messages m JOIN request_polls p ON p.poll_id = m.poll_id
  WHERE m.RequestId IS NOT NULL
), matched AS (
  SELECT a.poll_id, a.RequestId, r.acked_at,
    row_number() OVER (PARTITION BY r.RequestId, r.acked_at ORDER BY a.received_at DESC, a.poll_id DESC) AS nth
  FROM (SELECT DISTINCT RequestId, acked_at FROM archive_receipts WHERE ok) r
  JOIN asked a ON a.RequestId = r.RequestId AND a.received_at <= r.acked_at
), latest AS (
  SELECT poll_id, RequestId, max(acked_at) AS last_ok_at FROM matched WHERE nth = 1 GROUP BY poll_id, RequestId
)
SELECT a.poll_id, a.RequestId, a.received_at, l.last_ok_at, datediff('microsecond', a.received_at, l.last_ok_at) AS latency_us
FROM asked a LEFT JOIN latest l ON l.poll_id = a.poll_id AND l.RequestId = a.RequestId
