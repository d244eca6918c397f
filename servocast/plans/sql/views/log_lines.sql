SELECT DISTINCT *, coalesce(predicted NOT BETWEEN -200 AND 450, false) AS alerting,
       CASE WHEN predicted IS NULL THEN 'warmup' WHEN alerting THEN 'alert' ELSE 'ok' END AS status
FROM monitor_log
