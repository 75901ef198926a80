SELECT CAST(row_number() OVER (ORDER BY week_rank, exhibition_id) AS INTEGER) AS position_no,
  exhibition_id, title, week_rank
FROM exhibition_state
WHERE is_active AND week_rank IS NOT NULL
QUALIFY position_no <= 5
