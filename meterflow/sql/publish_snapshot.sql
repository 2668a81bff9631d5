-- Each publication in publish order with the live version after it.
WITH p AS (SELECT DISTINCT run_id, version, path, published_at FROM snapshot_publications),
w AS (
  SELECT run_id, version, published_at,
    max({'r': run_id, 'v': version}) OVER (ORDER BY published_at, run_id, version ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS live,
    max({'r': run_id, 'v': version}) OVER (ORDER BY published_at, run_id, version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM p
)
SELECT run_id, version, timezone('UTC', published_at) AS published_at, live.r AS live_run_id, live.v AS live_version,
       prev IS NULL OR live <> prev AS displaced
FROM w
