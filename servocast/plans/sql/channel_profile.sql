SELECT asset_id, channel, count(value) AS present, count(*) - count(value) AS missing,
       count(*) FILTER (value = 0) AS zeros, min(value) AS low, max(value) AS high, avg(value) AS mean,
       stddev_samp(value) AS std_dev
FROM history_cells
GROUP BY ALL
