SELECT exhibition_id, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(notice, '<[^>]+>|&[a-z0-9#]+;', ' ', 'g'), '(?i)^About[\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*[|｜][\t\n\x0b\x0c\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*Exhibition', ' '), '［[^］]+］', ' ', 'g'), '[※▶◆◇■□●○★☆△▲▽▼◀►▷*·,:：]+', ' ', 'g'), ' ') AS notice_cleaned
FROM exhibition_state
