SELECT 'not_null:exhibition_state.exhibition_id' AS check_name, count(*) AS failing FROM exhibition_state WHERE exhibition_id IS NULL
UNION ALL
SELECT 'not_null:exhibition_state.title' AS check_name, count(*) AS failing FROM exhibition_state WHERE title IS NULL
UNION ALL
SELECT 'not_null:price_option_state.exhibition_id' AS check_name, count(*) AS failing FROM price_option_state WHERE exhibition_id IS NULL
UNION ALL
SELECT 'not_null:price_option_state.sales_price' AS check_name, count(*) AS failing FROM price_option_state WHERE sales_price IS NULL
UNION ALL
SELECT 'not_null:audience_snapshots.exhibition_id' AS check_name, count(*) AS failing FROM audience_snapshots WHERE exhibition_id IS NULL
UNION ALL
SELECT 'not_null:audience_snapshots.snapshot_date' AS check_name, count(*) AS failing FROM audience_snapshots WHERE snapshot_date IS NULL
UNION ALL
SELECT 'not_null:rank_snapshots.exhibition_id' AS check_name, count(*) AS failing FROM rank_snapshots WHERE exhibition_id IS NULL
UNION ALL
SELECT 'not_null:rank_snapshots.snapshot_date' AS check_name, count(*) AS failing FROM rank_snapshots WHERE snapshot_date IS NULL
UNION ALL
SELECT 'unique:exhibition_state', count(*) FROM (
    SELECT 1 FROM exhibition_state WHERE exhibition_id IS NOT NULL
    GROUP BY exhibition_id HAVING count(*) > 1)
UNION ALL
SELECT 'unique:price_option_state', count(*) FROM (
    SELECT 1 FROM price_option_state WHERE exhibition_id IS NOT NULL AND seat_grade IS NOT NULL AND price_grade IS NOT NULL AND price_type_code IS NOT NULL
    GROUP BY exhibition_id, seat_grade, price_grade, price_type_code HAVING count(*) > 1)
UNION ALL
SELECT 'unique:audience_snapshots', count(*) FROM (
    SELECT 1 FROM audience_snapshots WHERE exhibition_id IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY exhibition_id, snapshot_date HAVING count(*) > 1)
UNION ALL
SELECT 'unique:rank_snapshots', count(*) FROM (
    SELECT 1 FROM rank_snapshots WHERE exhibition_id IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY exhibition_id, snapshot_date HAVING count(*) > 1)
UNION ALL
SELECT 'orphans:price_option_state', count(*) FROM price_option_state c
WHERE NOT EXISTS (SELECT 1 FROM exhibition_state e WHERE e.exhibition_id = c.exhibition_id)
UNION ALL
SELECT 'orphans:audience_snapshots', count(*) FROM audience_snapshots c
WHERE NOT EXISTS (SELECT 1 FROM exhibition_state e WHERE e.exhibition_id = c.exhibition_id)
UNION ALL
SELECT 'orphans:rank_snapshots', count(*) FROM rank_snapshots c
WHERE NOT EXISTS (SELECT 1 FROM exhibition_state e WHERE e.exhibition_id = c.exhibition_id)
