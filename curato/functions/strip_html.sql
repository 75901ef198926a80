SELECT exhibition_id, regexp_replace(notice, '<[^>]+>|&[a-z0-9#]+;', ' ', 'g') AS notice_text
FROM exhibition_state
