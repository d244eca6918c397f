SELECT tag_name, channel, count(*) AS readings, count(DISTINCT asset_id) AS assets, count(DISTINCT file_id) AS files,
       count(number) AS numbers, min(number) AS low, max(number) AS high, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings
GROUP BY ALL
