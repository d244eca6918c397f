SELECT *, $training_total AS total,
       row_number() OVER (PARTITION BY asset_id ORDER BY ts, row_id) AS seq,
       count(*) OVER (PARTITION BY asset_id) AS points
FROM sensor_history
WHERE ts IS NOT NULL AND speed IS DISTINCT FROM 0
