SELECT exhibition_id, snapshot_date, week_rank,
  lag(snapshot_date) OVER w AS prev_date, lag(week_rank) OVER w AS prev_week_rank,
  lag(week_rank) OVER w - week_rank AS week_rank_change
FROM rank_snapshots
WINDOW w AS (PARTITION BY exhibition_id ORDER BY snapshot_date)
