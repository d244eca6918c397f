WITH dated AS (
    SELECT asset_id, timezone('UTC', ts)::DATE AS log_date, error * error AS square FROM log_pairs WHERE ts IS NOT NULL
), daily AS (
    SELECT asset_id, log_date, count(*) AS n, avg(square) AS mse FROM dated GROUP BY ALL
)
SELECT daily.*, count(square) AS prior_n, avg(square) AS prior_mse, mse / nullif(prior_mse, 0) AS drift
FROM daily
LEFT JOIN dated ON dated.asset_id = daily.asset_id AND dated.log_date BETWEEN daily.log_date - 7 AND daily.log_date - 1
GROUP BY daily.asset_id, daily.log_date, n, mse
