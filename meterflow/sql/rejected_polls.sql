-- Poll bodies that are not one JSON array.
SELECT poll_id, timezone('UTC', received_at) AS received_at, body
FROM (SELECT *, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS b FROM request_polls)
WHERE NOT coalesce(CASE WHEN json_valid(b) THEN json_type(b) = 'ARRAY' END, false)
