SELECT asset_id, to_timestamp(epoch_us(ts) // 300000000 * 300) AS window_start, count(*) AS n,
       avg(error * error) AS mse, max(abs(error)) AS worst
FROM log_pairs
WHERE ts IS NOT NULL
GROUP BY ALL
