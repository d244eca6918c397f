SELECT asset_id, count(*) AS n, sum(error * error) AS sse, sse / n AS mse, avg(abs(error)) AS mae, avg(error) AS bias,
       avg(change * change) AS naive_mse, (SELECT avg(error * error) FROM log_pairs) AS fleet_mse
FROM log_pairs
GROUP BY asset_id
