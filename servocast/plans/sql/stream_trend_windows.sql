WITH windowed AS (
    SELECT *, epoch_us(ts) // 15000000 - unnest([0, 1, 2, 3]) AS quarter_minute FROM valid_messages
)
SELECT asset_id, to_timestamp(quarter_minute * 15) AS window_start, count(*) AS frames,
       count(*) FILTER (speed = 0) AS idle, count(*) FILTER (total < -200 OR total > 450) AS breaches,
       min(total) AS low, max(total) AS high, avg(total) AS mean
FROM windowed
GROUP BY ALL
