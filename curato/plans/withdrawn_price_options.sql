SELECT p.exhibition_id, p.seat_grade_name, p.price_grade_name, p.price_type_name, p.sales_price, p.crawled_at
FROM price_option_state p
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT exhibition_id, unnest(prices_raw) AS e FROM exhibition_state) x
  WHERE x.exhibition_id = p.exhibition_id
    AND x.e.seat_grade IS NOT DISTINCT FROM p.seat_grade_name
    AND x.e.name IS NOT DISTINCT FROM p.price_grade_name
    AND x.e.type IS NOT DISTINCT FROM p.price_type_name
    AND x.e.price IS NOT DISTINCT FROM p.sales_price)
