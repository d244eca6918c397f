WITH cells AS (
    SELECT asset_id, row_id, total, wire_place, CASE WHEN isfinite(stored) THEN stored END AS value,
           last_value(value IGNORE NULLS) OVER (PARTITION BY asset_id, channel ORDER BY seq) AS last_known
    FROM series UNPIVOT INCLUDE NULLS (stored FOR channel IN ($training_channels))
    JOIN tags USING (channel)
), totals AS (
    SELECT asset_id, total, count(value) < count(*) AS has_gap,
           coalesce(sum(last_known ORDER BY wire_place), 0) AS carried
    FROM cells
    GROUP BY asset_id, row_id, total
)
SELECT asset_id, count(*) AS points, count(*) FILTER (has_gap) AS incomplete, max(abs(total - carried)) AS max_shift,
       count(*) FILTER (total NOT BETWEEN -200 AND 450 AND carried BETWEEN -200 AND 450) AS false_breaches,
       count(*) FILTER (total BETWEEN -200 AND 450 AND carried NOT BETWEEN -200 AND 450) AS hidden_breaches
FROM totals
GROUP BY asset_id
