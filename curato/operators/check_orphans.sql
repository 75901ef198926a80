SELECT 'price_option_state' AS table_name, exhibition_id, count(*) AS orphan_rows FROM price_option_state c
WHERE NOT EXISTS (SELECT 1 FROM exhibition_state e WHERE e.exhibition_id = c.exhibition_id) GROUP BY exhibition_id
UNION ALL
SELECT 'audience_snapshots', exhibition_id, count(*) FROM audience_snapshots c
WHERE NOT EXISTS (SELECT 1 FROM exhibition_state e WHERE e.exhibition_id = c.exhibition_id) GROUP BY exhibition_id
UNION ALL
SELECT 'rank_snapshots', exhibition_id, count(*) FROM rank_snapshots c
WHERE NOT EXISTS (SELECT 1 FROM exhibition_state e WHERE e.exhibition_id = c.exhibition_id) GROUP BY exhibition_id
