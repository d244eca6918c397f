SELECT row_id, NULL::BIGINT AS message_id, asset_id, ts, file_name, $channels, NULL::DOUBLE AS total
FROM sensor_history
UNION ALL
SELECT NULL, message_id, asset_id, ts, file_name, $channels, total FROM valid_messages
