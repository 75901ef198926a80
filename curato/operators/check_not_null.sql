SELECT 'exhibition_state' AS table_name, 'exhibition_id' AS column_name, exhibition_id FROM exhibition_state WHERE exhibition_id IS NULL
UNION ALL
SELECT 'exhibition_state' AS table_name, 'title' AS column_name, exhibition_id FROM exhibition_state WHERE title IS NULL
UNION ALL
SELECT 'price_option_state' AS table_name, 'exhibition_id' AS column_name, exhibition_id FROM price_option_state WHERE exhibition_id IS NULL
UNION ALL
SELECT 'price_option_state' AS table_name, 'sales_price' AS column_name, exhibition_id FROM price_option_state WHERE sales_price IS NULL
UNION ALL
SELECT 'audience_snapshots' AS table_name, 'exhibition_id' AS column_name, exhibition_id FROM audience_snapshots WHERE exhibition_id IS NULL
UNION ALL
SELECT 'audience_snapshots' AS table_name, 'snapshot_date' AS column_name, exhibition_id FROM audience_snapshots WHERE snapshot_date IS NULL
UNION ALL
SELECT 'rank_snapshots' AS table_name, 'exhibition_id' AS column_name, exhibition_id FROM rank_snapshots WHERE exhibition_id IS NULL
UNION ALL
SELECT 'rank_snapshots' AS table_name, 'snapshot_date' AS column_name, exhibition_id FROM rank_snapshots WHERE snapshot_date IS NULL
