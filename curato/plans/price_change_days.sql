WITH p AS (
  SELECT exhibition_id, snapshot_date, prices_raw,
    lag(snapshot_date) OVER w AS prev_date, lag(prices_raw) OVER w AS prev_prices
  FROM rank_snapshots WINDOW w AS (PARTITION BY exhibition_id ORDER BY snapshot_date))
SELECT exhibition_id, snapshot_date, prev_date, CAST(len(prev_prices) AS INTEGER) AS options_before,
  CAST(len(prices_raw) AS INTEGER) AS options_after
FROM p
WHERE prev_date IS NOT NULL AND prices_raw IS DISTINCT FROM prev_prices
