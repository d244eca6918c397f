SELECT message_id, asset_id, nullif(file_name, '') AS file_name, ts, $channels, total FROM valid_messages
