SELECT point.asset_id, horizon, point.seq, point.total, later.total AS target,
       epoch_us(later.ts) - epoch_us(point.ts) AS elapsed_us
FROM (SELECT *, unnest([1, 10, 100]) AS horizon FROM series) AS point
JOIN series AS later ON later.asset_id = point.asset_id AND later.seq = point.seq + horizon
