SELECT asset_id, row_id, ts, file_name, speed, $wire_total AS total,
       max(epoch_us(ts)) OVER () - epoch_us(ts) AS age_us
FROM sensor_history
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY ts DESC, row_id DESC) = 1
