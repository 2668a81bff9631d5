-- Accepted text lines of the tolerant scan (rejected ones go to the quarantine).
WITH l AS (
  SELECT file_path, line_no, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM usage_lines
), j AS (
  SELECT file_path, line_no, t, CASE WHEN json_valid(t) THEN t END AS tj FROM l WHERE t <> ''
), objects AS (
  SELECT * FROM j WHERE coalesce(json_type(tj) = 'OBJECT', false)
)
SELECT file_path, line_no,
  {json_fields:tj}
FROM objects WHERE {json_ok:tj}
