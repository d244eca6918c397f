WITH daily AS (
    SELECT timezone('UTC', ts)::DATE AS log_date, asset_id, count(*) AS forecasts, count(*) FILTER (alerting) AS alerts
    FROM log_lines
    WHERE ts IS NOT NULL AND predicted IS NOT NULL
    GROUP BY ALL
)
SELECT log_date, (row_number() OVER (PARTITION BY log_date ORDER BY alerts DESC, asset_id))::INT AS place,
       asset_id, forecasts, alerts, alerts / forecasts AS alert_rate,
       alerts / sum(alerts) OVER (PARTITION BY log_date) AS fleet_share
FROM daily
WHERE alerts > 0
QUALIFY place <= 5
