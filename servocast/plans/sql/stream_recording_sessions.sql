WITH steps AS (
    SELECT asset_id, ts, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY asset_id ORDER BY ts) AS step
    FROM valid_messages
), grouped AS (
    SELECT *, count(*) FILTER (step >= 60000000) OVER (PARTITION BY asset_id ORDER BY ts) AS session FROM steps
)
SELECT asset_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS frames,
       max(step) FILTER (step >= 60000000) AS silence_us
FROM grouped
GROUP BY asset_id, session
