SELECT exhibition_id, snapshot_date,
  NULLIF(concat_ws(' / ', '일간 ' || day_rank || '위', '주간 ' || week_rank || '위', '월간 ' || month_rank || '위'), '') AS rank_text
FROM rank_snapshots
