WITH frames AS (
    SELECT asset_id, ts, row_id, speed IS NOT DISTINCT FROM 0 AS idle FROM sensor_history WHERE ts IS NOT NULL
), changes AS (
    SELECT *, idle IS DISTINCT FROM (lag(idle) OVER (PARTITION BY asset_id ORDER BY ts, row_id)) AS opens FROM frames
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY asset_id ORDER BY ts, row_id) AS stretch_no FROM changes
)
SELECT asset_id, stretch_no, idle, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS frames
FROM numbered
GROUP BY ALL
