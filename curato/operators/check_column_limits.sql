SELECT 'exhibition_state' AS table_name, 'exhibition_id' AS column_name, exhibition_id, length("exhibition_id")::INT AS text_length
FROM exhibition_state WHERE length("exhibition_id") > 50
UNION ALL
SELECT 'exhibition_state' AS table_name, 'title' AS column_name, exhibition_id, length("title")::INT AS text_length
FROM exhibition_state WHERE length("title") > 500
UNION ALL
SELECT 'exhibition_state' AS table_name, 'venue' AS column_name, exhibition_id, length("venue")::INT AS text_length
FROM exhibition_state WHERE length("venue") > 300
UNION ALL
SELECT 'exhibition_state' AS table_name, 'location' AS column_name, exhibition_id, length("location")::INT AS text_length
FROM exhibition_state WHERE length("location") > 50
UNION ALL
SELECT 'exhibition_state' AS table_name, 'address' AS column_name, exhibition_id, length("address")::INT AS text_length
FROM exhibition_state WHERE length("address") > 500
UNION ALL
SELECT 'exhibition_state' AS table_name, 'age_limit' AS column_name, exhibition_id, length("age_limit")::INT AS text_length
FROM exhibition_state WHERE length("age_limit") > 100
UNION ALL
SELECT 'exhibition_state' AS table_name, 'category' AS column_name, exhibition_id, length("category")::INT AS text_length
FROM exhibition_state WHERE length("category") > 100
UNION ALL
SELECT 'exhibition_state' AS table_name, 'genre' AS column_name, exhibition_id, length("genre")::INT AS text_length
FROM exhibition_state WHERE length("genre") > 100
UNION ALL
SELECT 'exhibition_state' AS table_name, 'rank' AS column_name, exhibition_id, length("rank")::INT AS text_length
FROM exhibition_state WHERE length("rank") > 100
UNION ALL
SELECT 'exhibition_state' AS table_name, 'image_url' AS column_name, exhibition_id, length("image_url")::INT AS text_length
FROM exhibition_state WHERE length("image_url") > 500
UNION ALL
SELECT 'exhibition_state' AS table_name, 'detail_url' AS column_name, exhibition_id, length("detail_url")::INT AS text_length
FROM exhibition_state WHERE length("detail_url") > 500
UNION ALL
SELECT 'price_option_state' AS table_name, 'exhibition_id' AS column_name, exhibition_id, length("exhibition_id")::INT AS text_length
FROM price_option_state WHERE length("exhibition_id") > 50
UNION ALL
SELECT 'price_option_state' AS table_name, 'seat_grade' AS column_name, exhibition_id, length("seat_grade")::INT AS text_length
FROM price_option_state WHERE length("seat_grade") > 20
UNION ALL
SELECT 'price_option_state' AS table_name, 'seat_grade_name' AS column_name, exhibition_id, length("seat_grade_name")::INT AS text_length
FROM price_option_state WHERE length("seat_grade_name") > 100
UNION ALL
SELECT 'price_option_state' AS table_name, 'price_grade' AS column_name, exhibition_id, length("price_grade")::INT AS text_length
FROM price_option_state WHERE length("price_grade") > 20
UNION ALL
SELECT 'price_option_state' AS table_name, 'price_grade_name' AS column_name, exhibition_id, length("price_grade_name")::INT AS text_length
FROM price_option_state WHERE length("price_grade_name") > 300
UNION ALL
SELECT 'price_option_state' AS table_name, 'price_type_code' AS column_name, exhibition_id, length("price_type_code")::INT AS text_length
FROM price_option_state WHERE length("price_type_code") > 20
UNION ALL
SELECT 'price_option_state' AS table_name, 'price_type_name' AS column_name, exhibition_id, length("price_type_name")::INT AS text_length
FROM price_option_state WHERE length("price_type_name") > 100
