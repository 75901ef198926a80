SELECT exhibition_id, title, venue, location, start_date, end_date, week_rank
FROM exhibition_state
WHERE is_active AND start_date <= DATE '2026-10-31' AND DATE '2026-10-31' <= end_date
