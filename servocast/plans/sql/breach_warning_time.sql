WITH lines AS (
    SELECT *, coalesce(isfinite(metric) AND metric NOT BETWEEN -200 AND 450, false) AS breaching FROM log_lines
)
SELECT onset.run_id, onset.seq, onset.asset_id, onset.ts, onset.metric,
       min(earlier.seq) FILTER (earlier.alerting) AS warned_seq, onset.seq - warned_seq AS lead_records,
       epoch_us(onset.ts) - first(epoch_us(earlier.ts) ORDER BY earlier.seq) FILTER (earlier.alerting) AS lead_us
FROM lines AS onset
LEFT JOIN lines AS earlier ON earlier.asset_id = onset.asset_id AND earlier.run_id = onset.run_id
                          AND earlier.seq BETWEEN onset.seq - 10 AND onset.seq - 1
WHERE onset.breaching
GROUP BY onset.run_id, onset.seq, onset.asset_id, onset.ts, onset.metric
HAVING count(*) FILTER (earlier.breaching) = 0
