-- Rows loaded from and lines rejected of every file that landed or was loaded.
WITH files AS (
  SELECT path AS file_path FROM run_files
  WHERE regexp_matches(path, '^(.*/)?Slice=([0-9]+)/RunId=([0-9]{10})/([^/._][^/]*\.json\.gz)$') AND NOT regexp_matches(path, '(^|/)_')
  UNION SELECT file_path FROM usage_records UNION SELECT file_path FROM usage_lines
), loaded AS (
  SELECT file_path, count(*) AS n FROM (SELECT file_path FROM usage_records UNION ALL SELECT file_path FROM accepted) GROUP BY file_path
), bad AS (SELECT file_path, count(*) AS n FROM rejected GROUP BY file_path)
SELECT nullif(regexp_extract(f.file_path, 'RunId=([0-9]{10})([^0-9]|$)', 1), '') AS run_id, f.file_path,
  f.file_path IN (SELECT path FROM run_files) AS listed, coalesce(loaded.n, 0) AS loaded_rows, coalesce(bad.n, 0) AS rejected_lines
FROM files f LEFT JOIN loaded ON loaded.file_path = f.file_path LEFT JOIN bad ON bad.file_path = f.file_path
