WITH g AS (
  SELECT location, count(*) AS active_count FROM exhibition_state WHERE is_active GROUP BY location)
SELECT CAST(row_number() OVER (ORDER BY active_count DESC, COALESCE(location, '기타'), location IS NULL) AS INTEGER) AS position_no,
  COALESCE(location, '기타') AS location, active_count
FROM g
QUALIFY position_no <= 5
