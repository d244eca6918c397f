WITH cells AS (
    SELECT row_id, asset_id, ts, total, channel, wire_place, if(isfinite(stored), stored, 0) AS value
    FROM series UNPIVOT INCLUDE NULLS (stored FOR channel IN ($training_channels))
    JOIN tags USING (channel)
), medians AS (
    SELECT asset_id, channel, list(value ORDER BY value)[(count(*) + 1) // 2] AS usual FROM cells GROUP BY ALL
)
SELECT row_id,
       (row_number() OVER (PARTITION BY row_id ORDER BY if(total > 450, usual - value, value - usual), wire_place))::INT
           AS place,
       asset_id, ts, total, channel, value - usual AS deviation
FROM cells JOIN medians USING (asset_id, channel)
WHERE total < -200 OR total > 450
QUALIFY place <= 3
