WITH r AS (
  SELECT * FROM crawl_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY completed_at, run_ts) = 1)
SELECT run_id, as_of, run_ts,
  CAST(row_number() OVER (ORDER BY run_ts, run_id) AS INTEGER) AS apply_order,
  row_number() OVER (PARTITION BY as_of ORDER BY run_ts, run_id) > 1 AS is_rerun
FROM r
