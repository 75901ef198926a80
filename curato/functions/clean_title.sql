SELECT exhibition_id, regexp_replace(title, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*[\[［【〔][^\]］】〕]*[\]］】〕][\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*', '') AS title_cleaned, title AS title_raw
FROM exhibition_state
