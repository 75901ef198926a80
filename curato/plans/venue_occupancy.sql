WITH days AS (SELECT CAST(d AS DATE) AS on_day FROM range(DATE '2026-11-01', DATE '2026-12-01', INTERVAL 1 DAY) t(d)),
r AS (
  SELECT e.venue, days.on_day FROM exhibition_state e JOIN days
    ON e.start_date <= days.on_day AND days.on_day <= e.end_date
  WHERE e.venue IS NOT NULL AND e.venue <> ''),
g AS (SELECT venue, on_day, count(*) AS running FROM r GROUP BY venue, on_day)
SELECT venue, on_day, running, running / sum(running) OVER (PARTITION BY on_day) AS share
FROM g
