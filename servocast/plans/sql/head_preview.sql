SELECT (row_number() OVER (ORDER BY ts NULLS LAST, asset_id, row_id))::INT AS row_no,
       row_id, asset_id, ts, $training_channels
FROM sensor_history
QUALIFY row_no <= 5
