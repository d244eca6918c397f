WITH residuals AS (
    SELECT next.run_id, next.seq, next.asset_id, next.ts, next.metric, next.metric - line.predicted AS residual
    FROM log_lines AS line
    JOIN log_lines AS next ON next.asset_id = line.asset_id AND next.run_id = line.run_id AND next.seq = line.seq + 1
    WHERE isfinite(line.predicted) AND isfinite(next.metric)
)
SELECT *, list_sort(list(abs(residual)) OVER earlier)[50] AS usual_error, metric BETWEEN -200 AND 450 AS in_band
FROM residuals
WINDOW earlier AS (PARTITION BY asset_id, run_id ORDER BY seq ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 100 AND abs(residual) > 8 * usual_error
