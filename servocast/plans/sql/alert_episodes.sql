WITH alerts AS (
    SELECT *, seq - row_number() OVER (PARTITION BY asset_id, run_id ORDER BY seq) AS episode
    FROM log_lines
    WHERE alerting
)
SELECT run_id, min(seq) AS first_seq, asset_id, max(seq) AS last_seq, count(*) AS alerts,
       min(ts) AS first_ts, max(ts) AS last_ts,
       first(predicted ORDER BY greatest(-200 - predicted, predicted - 450) DESC, seq) FILTER (isfinite(predicted))
           AS peak
FROM alerts
GROUP BY asset_id, run_id, episode
