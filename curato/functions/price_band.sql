SELECT exhibition_id, price_min,
  CASE WHEN price_min IS NULL THEN '가격 미정' WHEN price_min < 10000 THEN '1만원 미만' WHEN price_min < 20000 THEN '1만~2만원'
       WHEN price_min < 30000 THEN '2만~3만원' WHEN price_min < 50000 THEN '3만~5만원' ELSE '5만원 이상' END AS price_range
FROM (SELECT exhibition_id, list_min(list_transform(list_filter(prices_raw, lambda x: x.price > 0), lambda x: x.price)) AS price_min FROM exhibition_state) e
