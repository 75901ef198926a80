WITH mart AS (
WITH e AS (SELECT exhibition_id, regexp_replace(title, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*[\[［【〔][^\]］】〕]*[\]］】〕][\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*', '') AS title_cleaned, title AS title_raw, venue, location, address, latitude, longitude,
  start_date, end_date, CAST(end_date - start_date AS INTEGER) AS duration_days, COALESCE(is_active AND start_date <= DATE '2026-10-31' AND DATE '2026-10-31' <= end_date, false) AS is_currently_on,
  COALESCE(end_date < DATE '2026-10-31', false) AS is_ended,
  CAST(CASE WHEN end_date - DATE '2026-10-31' >= 0 THEN end_date - DATE '2026-10-31' END AS INTEGER) AS days_remaining,
  trim(regexp_replace(regexp_replace(regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(hours, '<[^>]+>|&[a-z0-9#]+;', ' ', 'g'), '(?s)^.*(?:관람시간|운영[\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*시간|관람일정)[\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*[\[\]【】〔〕：:）]*[\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*', ''), '(?:^|[\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]+)[-·*•,]+[\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*', ' ', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]{2,}', ' ', 'g'), ' '), '(?s)[\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*※.*', ''), '[▶◆◇■□●○★☆△▲▽▼◀►▷\[\]【】〔〕（）｛｝［］]', ' ', 'g'), '[\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]{2,}', ' ', 'g'), ' ') AS hours, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(notice, '<[^>]+>|&[a-z0-9#]+;', ' ', 'g'), '(?i)^About[\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*[|｜][\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*Exhibition', ' '), '［[^］]+］', ' ', 'g'), '[※▶◆◇■□●○★☆△▲▽▼◀►▷*·,:：]+', ' ', 'g'), ' ') AS notice, age_limit, category, genre, day_rank, week_rank, month_rank,
  rank AS rank_text, list_min(list_transform(list_filter(prices_raw, lambda x: x.price > 0), lambda x: x.price)) AS price_min, list_max(list_transform(list_filter(prices_raw, lambda x: x.price > 0), lambda x: x.price)) AS price_max, CAST(COALESCE(len(list_filter(prices_raw, lambda x: x.price > 0)), 0) AS INTEGER) AS price_options_count, COALESCE(len(list_filter(prices_raw, lambda x: contains(x.type, '할인'))) > 0, false) AS has_discount,
  prices_raw, image_url, detail_url, is_active, crawled_at, updated_at
FROM exhibition_state),
r AS (SELECT exhibition_id, min(sales_price) AS mn, max(sales_price) AS mx, max(discount_rate_calc) AS md
      FROM (SELECT exhibition_id, seat_grade_name, price_grade_name, price_type_name, price_type_code, sales_price, CASE WHEN NOT contains(price_type_name, '할인') THEN sales_price WHEN origin_price > 0 THEN origin_price WHEN discount_rate > 0 THEN CASE WHEN (10000 - CAST(discount_rate * 100 AS BIGINT)) > 0 THEN CAST((20000 * CAST(sales_price AS BIGINT) + (10000 - CAST(discount_rate * 100 AS BIGINT))) // (2 * (10000 - CAST(discount_rate * 100 AS BIGINT))) AS INTEGER) END END AS origin_price_calc, discount_rate, COALESCE(contains(price_type_name, '할인'), false) AS is_discount, CASE WHEN NOT contains(price_type_name, '할인') THEN 0 WHEN origin_price > 0 AND origin_price > sales_price THEN origin_price - sales_price WHEN discount_rate > 0 THEN CASE WHEN (10000 - CAST(discount_rate * 100 AS BIGINT)) > 0 THEN CAST((2 * CAST(sales_price AS BIGINT) * CAST(discount_rate * 100 AS BIGINT) + (10000 - CAST(discount_rate * 100 AS BIGINT))) // (2 * (10000 - CAST(discount_rate * 100 AS BIGINT))) AS INTEGER) END END AS discount_amount, CASE WHEN NOT contains(price_type_name, '할인') THEN CAST(0 AS DECIMAL(5,2)) WHEN discount_rate > 0 THEN discount_rate WHEN origin_price > 0 AND origin_price > sales_price THEN CAST(CAST((2000 * CAST(origin_price - sales_price AS BIGINT) + origin_price) // (2 * origin_price) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(5,2)) END AS discount_rate_calc, crawled_at FROM price_option_state WHERE sales_price > 0) p GROUP BY exhibition_id)
SELECT e.exhibition_id, title_cleaned AS title, location, category, is_currently_on, week_rank,
  CASE WHEN price_min IS NULL THEN '가격 미정' WHEN price_min < 10000 THEN '1만원 미만' WHEN price_min < 20000 THEN '1만~2만원'
       WHEN price_min < 30000 THEN '2만~3만원' WHEN price_min < 50000 THEN '3만~5만원' ELSE '5만원 이상' END AS price_range,
  COALESCE(mn, price_min) AS price_min_final, COALESCE(mx, price_max) AS price_max_final, has_discount,
  CAST(md AS DECIMAL(5,2)) AS max_discount_rate
FROM e LEFT JOIN r ON e.exhibition_id = r.exhibition_id
WHERE is_active
)
SELECT category, exhibitions, with_discount, with_discount * 100.0 / exhibitions AS discount_share_pct,
  mean_best_discount_rate, best_discount_rate
FROM (SELECT CASE WHEN category IS NULL OR category = '' THEN '기타' ELSE category END AS category, count(*) AS exhibitions,
        count(*) FILTER (WHERE has_discount) AS with_discount,
        avg(CAST(max_discount_rate AS DOUBLE)) AS mean_best_discount_rate, max(max_discount_rate) AS best_discount_rate
      FROM mart GROUP BY 1) g
