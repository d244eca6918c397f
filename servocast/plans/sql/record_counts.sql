SELECT asset_id, count(*) AS frames, count(*) - count(ts) AS untimed, count(ts) FILTER (speed = 0) AS idle,
       frames - untimed - idle AS points, greatest((points - 1) // 100, 0) AS blocks,
       points - 100 * blocks AS unused, greatest(points - 99, 0) AS full_windows
FROM sensor_history
GROUP BY asset_id
