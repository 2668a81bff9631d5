-- Chunks with receipts but none ok: attempts and the latest error.
WITH r AS (SELECT DISTINCT * FROM delivery_receipts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY RequestId, chunk_no ORDER BY sent_at DESC, attempt DESC) AS rn FROM r)
SELECT RequestId, chunk_no, count(*) AS attempts, max(CASE WHEN rn = 1 THEN error END) AS last_error
FROM ranked GROUP BY RequestId, chunk_no HAVING NOT bool_or(ok)
