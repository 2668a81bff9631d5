-- Per request: chunks acknowledged, rows of each chunk's first ok receipt, failures, time span.
WITH r AS (SELECT DISTINCT * FROM delivery_receipts),
first_ok AS (
  SELECT RequestId, coalesce(row_count, 0) AS rc FROM (
    SELECT *, row_number() OVER (PARTITION BY RequestId, chunk_no ORDER BY sent_at, attempt) AS rn FROM r WHERE ok)
  WHERE rn = 1
), delivered AS (SELECT RequestId, sum(rc) AS rows_delivered FROM first_ok GROUP BY RequestId),
per_req AS (
  SELECT RequestId, count(DISTINCT CASE WHEN ok THEN chunk_no END) AS chunks_ok,
         count(*) FILTER (WHERE NOT ok) AS failed_attempts,
         timezone('UTC', min(sent_at)) AS first_sent_at, timezone('UTC', max(sent_at)) AS last_sent_at
  FROM r GROUP BY RequestId
)
SELECT p.RequestId, p.chunks_ok, coalesce(d.rows_delivered, 0) AS rows_delivered, p.failed_attempts,
       p.first_sent_at, p.last_sent_at
FROM per_req p LEFT JOIN delivered d USING (RequestId)
