-- Raw values that are present and those that typing loses, per run and field.
WITH present AS (
  UNPIVOT (SELECT run_id, {counted} FROM usage_records GROUP BY run_id) ON COLUMNS(* EXCLUDE run_id) INTO NAME field VALUE n
), kept AS (
  UNPIVOT (SELECT run_id, {counted} FROM fact GROUP BY run_id) ON COLUMNS(* EXCLUDE run_id) INTO NAME field VALUE n
)
SELECT p.run_id, p.field, p.n AS present_values, p.n - k.n AS lost_values
FROM present p JOIN kept k ON k.run_id = p.run_id AND k.field = p.field
