WITH worded AS (
    SELECT *, [
        CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'NaN'
             WHEN isinf(value) THEN if(value > 0, 'Infinity', '-Infinity')
             ELSE value::VARCHAR::DECIMAL(38, 2)::VARCHAR END
        FOR value IN [metric, predicted]
    ] AS texts
    FROM log_lines
)
SELECT run_id, seq, asset_id, status,
       concat_ws(
           chr(10),
           'Metric at time ' || seq || ': ' || texts[1],
           CASE WHEN status <> 'warmup' THEN 'Next timestamp aggregate metric prediction: ' || texts[2] END,
           CASE status WHEN 'ok' THEN 'Forecast does not exceed threshold for alert!'
                       WHEN 'alert' THEN 'Forecast exceeds acceptable threshold - Alert Sent!' END
       ) AS message
FROM worded
