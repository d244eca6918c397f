SELECT message_id, asset_id, file_name, ts, total
FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY asset_id, file_name, ts ORDER BY message_id) = 1
