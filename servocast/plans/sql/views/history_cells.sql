SELECT row_id, asset_id, ts, moving, channel, wire_place, CASE WHEN isfinite(stored) THEN stored END AS value
FROM (SELECT *, speed IS DISTINCT FROM 0 AS moving FROM sensor_history)
     UNPIVOT INCLUDE NULLS (stored FOR channel IN ($channels))
JOIN tags USING (channel)
