SELECT run_id, seq AS x1, asset_id, try_cast(trunc(metric) AS BIGINT) AS y1,
       seq + 1 AS x2, try_cast(trunc(coalesce(predicted, 0)) AS BIGINT) AS y2
FROM log_lines
