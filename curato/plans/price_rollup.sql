SELECT exhibition_id, min(sales_price) AS price_min_actual, max(sales_price) AS price_max_actual,
  max(discount_rate_calc) AS max_discount_rate
FROM (SELECT exhibition_id, seat_grade_name, price_grade_name, price_type_name, price_type_code, sales_price, CASE WHEN NOT contains(price_type_name, '할인') THEN sales_price WHEN origin_price > 0 THEN origin_price WHEN discount_rate > 0 THEN CASE WHEN (10000 - CAST(discount_rate * 100 AS BIGINT)) > 0 THEN CAST((20000 * CAST(sales_price AS BIGINT) + (10000 - CAST(discount_rate * 100 AS BIGINT))) // (2 * (10000 - CAST(discount_rate * 100 AS BIGINT))) AS INTEGER) END END AS origin_price_calc, discount_rate, COALESCE(contains(price_type_name, '할인'), false) AS is_discount, CASE WHEN NOT contains(price_type_name, '할인') THEN 0 WHEN origin_price > 0 AND origin_price > sales_price THEN origin_price - sales_price WHEN discount_rate > 0 THEN CASE WHEN (10000 - CAST(discount_rate * 100 AS BIGINT)) > 0 THEN CAST((2 * CAST(sales_price AS BIGINT) * CAST(discount_rate * 100 AS BIGINT) + (10000 - CAST(discount_rate * 100 AS BIGINT))) // (2 * (10000 - CAST(discount_rate * 100 AS BIGINT))) AS INTEGER) END END AS discount_amount, CASE WHEN NOT contains(price_type_name, '할인') THEN CAST(0 AS DECIMAL(5,2)) WHEN discount_rate > 0 THEN discount_rate WHEN origin_price > 0 AND origin_price > sales_price THEN CAST(CAST((2000 * CAST(origin_price - sales_price AS BIGINT) + origin_price) // (2 * origin_price) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(5,2)) END AS discount_rate_calc, crawled_at FROM price_option_state WHERE sales_price > 0) p
GROUP BY exhibition_id
