SELECT 'exhibition_state' AS table_name, exhibition_id, CAST(NULL AS VARCHAR) AS seat_grade, CAST(NULL AS VARCHAR) AS price_grade,
  CAST(NULL AS VARCHAR) AS price_type_code, CAST(NULL AS DATE) AS snapshot_date, count(*) AS occurrences
FROM exhibition_state WHERE exhibition_id IS NOT NULL GROUP BY exhibition_id HAVING count(*) > 1
UNION ALL
SELECT 'price_option_state', exhibition_id, seat_grade, price_grade, price_type_code, NULL, count(*)
FROM price_option_state
WHERE exhibition_id IS NOT NULL AND seat_grade IS NOT NULL AND price_grade IS NOT NULL AND price_type_code IS NOT NULL
GROUP BY exhibition_id, seat_grade, price_grade, price_type_code HAVING count(*) > 1
UNION ALL
SELECT 'audience_snapshots', exhibition_id, NULL, NULL, NULL, snapshot_date, count(*)
FROM audience_snapshots WHERE exhibition_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY exhibition_id, snapshot_date HAVING count(*) > 1
UNION ALL
SELECT 'rank_snapshots', exhibition_id, NULL, NULL, NULL, snapshot_date, count(*)
FROM rank_snapshots WHERE exhibition_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY exhibition_id, snapshot_date HAVING count(*) > 1
