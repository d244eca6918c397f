SELECT asset_id, run_id, seq, ts, metric, predicted, status,
       max(ts) FILTER (alerting) OVER (PARTITION BY asset_id) AS last_alert_ts
FROM log_lines
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY ts DESC, run_id DESC, seq DESC) = 1
