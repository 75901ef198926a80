WITH rows AS (SELECT 'listing_pages' AS feed, * FROM listing_pages
UNION ALL SELECT 'summary_feed' AS feed, * FROM summary_feed
UNION ALL SELECT 'place_feed' AS feed, * FROM place_feed
UNION ALL SELECT 'price_feed' AS feed, * FROM price_feed
UNION ALL SELECT 'best_price_feed' AS feed, * FROM best_price_feed
UNION ALL SELECT 'booking_stats_feed' AS feed, * FROM booking_stats_feed),
starts AS (SELECT run_id, min(run_ts) AS run_ts FROM crawl_runs GROUP BY run_id),
ids AS (SELECT feed, run_id, key, ok, http_status, body, fetched_at, count(*) AS copies FROM rows
        GROUP BY feed, run_id, key, ok, http_status, body, fetched_at),
k AS (
  SELECT i.feed, i.run_id, i.key, sum(copies) AS n, sum(CASE WHEN NOT ok THEN copies ELSE 0 END) AS failed,
    sum(copies - 1) AS dups,
    sum(CASE WHEN fetched_at > s.run_ts + INTERVAL 12 HOUR THEN copies ELSE 0 END) AS late,
    bool_or(ok) AS has_ok, bool_or(s.run_ts IS NOT NULL) AS in_manifest
  FROM ids i LEFT JOIN starts s ON i.run_id = s.run_id
  GROUP BY i.feed, i.run_id, i.key)
SELECT run_id, feed, CAST(sum(n) AS BIGINT) AS landed_rows, count(*) AS distinct_keys,
  CAST(sum(failed) AS BIGINT) AS failed_rows, count(*) FILTER (WHERE NOT has_ok) AS failed_keys,
  CAST(sum(dups) AS BIGINT) AS duplicate_rows,
  CASE WHEN bool_or(in_manifest) THEN CAST(sum(late) AS BIGINT) END AS late_rows,
  bool_or(in_manifest) AS in_manifest
FROM k GROUP BY run_id, feed
