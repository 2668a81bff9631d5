-- One row per object element of every poll body that is a JSON array.
WITH polls AS (
  SELECT poll_id, CASE WHEN json_valid(b) THEN b END AS b
  FROM (SELECT poll_id, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS b FROM request_polls)
), arrays AS (
  SELECT poll_id, b FROM polls WHERE coalesce(json_type(b) = 'ARRAY', false)
), elements AS (
  SELECT poll_id, i, json_extract(b, '$[' || i || ']') AS e
  FROM (SELECT poll_id, b, unnest(range(CAST(json_array_length(b) AS BIGINT))) AS i FROM arrays)
)
SELECT poll_id, CAST(i + 1 AS INTEGER) AS msg_no,
  json_extract_string(e, '$.RequestId') AS RequestId,
  json_extract_string(e, '$.RequestIdentityType') AS RequestIdentityType,
  json_extract_string(e, '$.Id') AS Id,
  json_extract_string(e, '$.ReportingIntervalStart') AS ReportingIntervalStart,
  json_extract_string(e, '$.ReportingTimeIntervalType') AS ReportingTimeIntervalType,
  json_extract_string(e, '$.ReportingIntervalDuration') AS ReportingIntervalDuration
FROM elements WHERE json_type(e) = 'OBJECT'
