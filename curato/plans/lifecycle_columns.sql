SELECT exhibition_id,
  CAST(end_date - start_date AS INTEGER) AS duration_days,
  COALESCE(is_active AND start_date <= DATE '2026-10-31' AND DATE '2026-10-31' <= end_date, false) AS is_currently_on,
  COALESCE(end_date < DATE '2026-10-31', false) AS is_ended,
  CAST(CASE WHEN end_date - DATE '2026-10-31' >= 0 THEN end_date - DATE '2026-10-31' END AS INTEGER) AS days_remaining
FROM exhibition_state
