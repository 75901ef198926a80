WITH l AS (SELECT DISTINCT exhibition_id, snapshot_date FROM rank_snapshots),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_day
      FROM (SELECT DISTINCT snapshot_date FROM l) x)
SELECT d.snapshot_date,
  (SELECT count(*) FROM l WHERE l.snapshot_date = d.snapshot_date) AS listed,
  (SELECT count(*) FROM l WHERE l.snapshot_date = d.snapshot_date
     AND NOT EXISTS (SELECT 1 FROM l p WHERE p.snapshot_date = d.prev_day AND p.exhibition_id = l.exhibition_id)) AS new_ids,
  (SELECT count(*) FROM l p WHERE p.snapshot_date = d.prev_day
     AND NOT EXISTS (SELECT 1 FROM l c WHERE c.snapshot_date = d.snapshot_date AND c.exhibition_id = p.exhibition_id)) AS dropped_ids
FROM d
