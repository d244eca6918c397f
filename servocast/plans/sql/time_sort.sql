SELECT row_number() OVER (ORDER BY ts NULLS LAST, asset_id, row_id) AS sort_no, row_id, asset_id, ts
FROM sensor_history
