SELECT row_id, channel, asset_id, ts, value AS reading FROM charted_cells
UNION ALL
SELECT row_id, 'total', asset_id, ts, total FROM series
