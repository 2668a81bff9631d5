-- Which stored versions are still needed: the live one and the one readers saw before it.
WITH p AS (SELECT DISTINCT run_id, version, path, published_at FROM snapshot_publications),
live AS (SELECT * FROM p ORDER BY run_id DESC, version DESC LIMIT 1),
previous AS (
  SELECT p.* FROM p, live
  WHERE (p.published_at, p.run_id, p.version) < (live.published_at, live.run_id, live.version)
  ORDER BY p.run_id DESC, p.version DESC LIMIT 1
)
SELECT run_id, version, path,
  CASE WHEN (run_id, version) IN (SELECT (run_id, version) FROM live) THEN 'live'
       WHEN (run_id, version) IN (SELECT (run_id, version) FROM previous) THEN 'previous'
       ELSE 'expired' END AS state
FROM p
