SELECT asset_id, ts, files, 28 - channels AS filled, $zero_filled FROM merged_frames
