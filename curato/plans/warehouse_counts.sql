SELECT
  (SELECT count(*) FROM exhibition_state) AS total,
  (SELECT count(*) FROM exhibition_state WHERE is_active) AS active,
  (SELECT count(*) FROM rank_snapshots) AS history,
  (SELECT count(*) FROM price_option_state) AS prices,
  (SELECT count(*) FROM audience_snapshots) AS stats_records,
  (SELECT count(*) FROM exhibition_state WHERE is_active AND prices_raw IS NOT NULL) AS price_collected
