SELECT exhibition_id, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start, count(*) AS snapshots,
  avg(CAST(age10_rate AS DOUBLE)) AS mean_age10, avg(CAST(age20_rate AS DOUBLE)) AS mean_age20,
  avg(CAST(age30_rate AS DOUBLE)) AS mean_age30, avg(CAST(age40_rate AS DOUBLE)) AS mean_age40,
  avg(CAST(age50_rate AS DOUBLE)) AS mean_age50, avg(CAST(male_rate AS DOUBLE)) AS mean_male,
  avg(CAST(female_rate AS DOUBLE)) AS mean_female
FROM audience_snapshots
GROUP BY exhibition_id, week_start
