-- Runs of the landing listing: sorted slices, data file count and bytes.
WITH files AS (
  SELECT regexp_extract(path, '^(.*/)?Slice=([0-9]+)/RunId=([0-9]{10})/([^/._][^/]*\.json\.gz)$', 3) AS run_id,
         CAST(regexp_extract(path, '^(.*/)?Slice=([0-9]+)/RunId=([0-9]{10})/([^/._][^/]*\.json\.gz)$', 2) AS INTEGER) AS slice,
         size_bytes
  FROM run_files
  WHERE regexp_matches(path, '^(.*/)?Slice=([0-9]+)/RunId=([0-9]{10})/([^/._][^/]*\.json\.gz)$')
    AND NOT regexp_matches(path, '(^|/)_')
)
SELECT run_id, list_sort(list_distinct(list(slice))) AS slices, count(*) AS file_count,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM files GROUP BY run_id
