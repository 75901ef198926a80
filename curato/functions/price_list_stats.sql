SELECT exhibition_id, list_min(list_transform(list_filter(prices_raw, lambda x: x.price > 0), lambda x: x.price)) AS price_min, list_max(list_transform(list_filter(prices_raw, lambda x: x.price > 0), lambda x: x.price)) AS price_max, CAST(COALESCE(len(list_filter(prices_raw, lambda x: x.price > 0)), 0) AS INTEGER) AS price_options_count
FROM exhibition_state
