SELECT asset_id, seq, min(ts) OVER latest AS first_ts, ts, list(total) OVER latest AS totals
FROM series
WINDOW latest AS (PARTITION BY asset_id ORDER BY seq ROWS 99 PRECEDING)
QUALIFY seq >= 100
