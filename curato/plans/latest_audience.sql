SELECT exhibition_id, snapshot_date, CAST(a10 AS DECIMAL(5,2)) AS age10_rate, CAST(a20 AS DECIMAL(5,2)) AS age20_rate,
  CAST(a30 AS DECIMAL(5,2)) AS age30_rate, CAST(a40 AS DECIMAL(5,2)) AS age40_rate, CAST(a50 AS DECIMAL(5,2)) AS age50_rate,
  male_rate, female_rate, CASE WHEN a10 >= a20 AND a10 >= a30 AND a10 >= a40 AND a10 >= a50 THEN '10대' WHEN a20 >= a30 AND a20 >= a40 AND a20 >= a50 THEN '20대' WHEN a30 >= a40 AND a30 >= a50 THEN '30대' WHEN a40 >= a50 THEN '40대' ELSE '50대' END AS top_age_group, CASE WHEN COALESCE(female_rate, 0) > COALESCE(male_rate, 0) THEN '여성' ELSE '남성' END AS gender_dominant
FROM (SELECT *, COALESCE(age10_rate, 0) AS a10, COALESCE(age20_rate, 0) AS a20, COALESCE(age30_rate, 0) AS a30, COALESCE(age40_rate, 0) AS a40, COALESCE(age50_rate, 0) AS a50 FROM audience_snapshots) s
QUALIFY row_number() OVER (PARTITION BY exhibition_id ORDER BY snapshot_date DESC) = 1
