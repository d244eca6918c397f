SELECT line.asset_id, next.ts, line.predicted, next.metric AS actual, next.metric - line.predicted AS error,
       CASE WHEN isfinite(line.metric) THEN next.metric - line.metric END AS change
FROM log_lines AS line
JOIN log_lines AS next ON next.asset_id = line.asset_id AND next.run_id = line.run_id AND next.seq = line.seq + 1
WHERE isfinite(line.predicted) AND isfinite(next.metric)
