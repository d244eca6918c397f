SELECT asset_id, points,
       list(total ORDER BY seq) FILTER (seq BETWEEN points - 100 AND points - 1) AS x,
       list(total ORDER BY seq) FILTER (seq > points - 100) AS y,
       x[-1] AS last_x, y[-1] AS last_y,
       (count(*) FILTER (seq > points - 100 AND seq BETWEEN 2 AND 100 * ((points - 1) // 100) + 1))::INT AS leaked
FROM series
WHERE points > 100
GROUP BY asset_id, points
