-- Each distinct request id with the first 15 hex digits of its MD5 as an integer.
SELECT DISTINCT RequestId, CAST('0x' || substr(md5(RequestId), 1, 15) AS BIGINT) AS map_id
FROM messages WHERE RequestId IS NOT NULL
