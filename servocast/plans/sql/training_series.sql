SELECT asset_id, seq, row_id, ts, total FROM series
