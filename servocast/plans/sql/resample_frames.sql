WITH steps AS (
    SELECT *, epoch_us(ts) AS us, us - lag(epoch_us(ts)) OVER (PARTITION BY asset_id ORDER BY ts) AS step
    FROM (
        SELECT * FROM sensor_history WHERE ts IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY asset_id, ts)
    )
), grouped AS (
    SELECT *, count(*) FILTER (step >= 60000000) OVER (PARTITION BY asset_id ORDER BY ts) AS session FROM steps
), carried AS (
    SELECT asset_id, us, $carried_forward FROM grouped WINDOW so_far AS (PARTITION BY asset_id, session ORDER BY ts)
), grid AS (
    SELECT asset_id, unnest(generate_series(min(us) + (1000000 - min(us) % 1000000) % 1000000, max(us), 1000000)) AS us
    FROM grouped GROUP BY asset_id, session
)
SELECT grid.asset_id, make_timestamptz(grid.us) AS grid_ts, grid.us - carried.us AS age_us, $channels
FROM grid ASOF JOIN carried ON grid.asset_id = carried.asset_id AND grid.us >= carried.us
