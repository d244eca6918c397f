SELECT asset_id, ts, channels, speed, $wire_total AS total FROM merged_frames
