WITH margins AS (
    SELECT unnest(range(-200, 201, 25))::INT AS margin
), outcomes AS (
    SELECT margin, actual NOT BETWEEN -200 AND 450 AS breach,
           predicted NOT BETWEEN -200 - margin AND 450 + margin AS alert
    FROM margins LEFT JOIN log_pairs ON true
)
SELECT margin, count(*) FILTER (alert AND breach) AS hits, count(*) FILTER (alert AND NOT breach) AS false_alarms,
       count(*) FILTER (breach AND NOT alert) AS misses, count(*) FILTER (NOT breach AND NOT alert) AS quiet,
       hits / nullif(hits + false_alarms, 0) AS alert_precision, hits / nullif(hits + misses, 0) AS alert_recall
FROM outcomes
GROUP BY margin
