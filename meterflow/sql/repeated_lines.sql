-- Lines per usage file, and how many equal the line before.
WITH once AS (
  SELECT DISTINCT file_path, line_no, line FROM (
    SELECT file_path, line_no, line FROM usage_lines UNION ALL SELECT file_path, line_no, line FROM resent_lines)
), marked AS (
  SELECT o.file_path, CASE WHEN o.line = p.line THEN 1 ELSE 0 END AS again
  FROM once o LEFT JOIN once p ON p.file_path = o.file_path AND p.line_no = o.line_no - 1
)
SELECT nullif(regexp_extract(file_path, 'RunId=([0-9]+)', 1), '') AS run_id, file_path,
  count(*) AS line_count, CAST(sum(again) AS BIGINT) AS repeated_lines
FROM marked GROUP BY file_path
