SELECT line.run_id, line.seq + 1 AS target_seq, line.asset_id, next.ts AS target_ts, line.predicted AS forecast,
       CASE WHEN isfinite(next.metric) THEN next.metric END AS actual, actual - forecast AS residual
FROM log_lines AS line
LEFT JOIN log_lines AS next ON next.asset_id = line.asset_id AND next.run_id = line.run_id AND next.seq = line.seq + 1
WHERE isfinite(line.predicted)
