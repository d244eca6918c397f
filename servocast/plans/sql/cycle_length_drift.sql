WITH steps AS (
    SELECT asset_id, ts, j1_actual_position AS place, lag(j1_actual_position) OVER robot AS last_place,
           if(isfinite(speed), speed, NULL) AS pace, epoch_us(ts) - lag(epoch_us(ts)) OVER robot AS step
    FROM (
        SELECT * FROM sensor_history WHERE ts IS NOT NULL AND isfinite(j1_actual_position)
        QUALIFY row_id = max(row_id) OVER (PARTITION BY asset_id, ts)
    ) WINDOW robot AS (PARTITION BY asset_id ORDER BY ts)
), grouped AS (
    SELECT *, max(if(step < 60000000, NULL, ts)) OVER robot AS first_ts, count(*) FILTER (pace = 0) OVER robot AS idled
    FROM steps WINDOW robot AS (PARTITION BY asset_id ORDER BY ts)
), levels AS (
    SELECT asset_id, first_ts, quantile_disc(place, 0.5) FILTER (pace IS DISTINCT FROM 0) AS level,
           quantile_disc(pace, 0.5) FILTER (pace <> 0) AS speed
    FROM grouped GROUP BY ALL
), rises AS (
    SELECT *, epoch_us(ts) - epoch_us(first_ts) - step + (level - last_place) / (place - last_place) * step AS crossing
    FROM grouped JOIN levels USING (asset_id, first_ts) WHERE step < 60000000 AND last_place < level AND level <= place
), durations AS (
    SELECT asset_id, first_ts, (crossing - lag(crossing) OVER own) / 1e6 AS length FROM rises
    WINDOW own AS (PARTITION BY asset_id, first_ts ORDER BY ts) QUALIFY idled = lag(idled - if(pace = 0, 1, 0)) OVER own
), measured AS (
    SELECT asset_id, first_ts, count(length) AS cycles, quantile_disc(length, 0.5) AS cycle_seconds, speed
    FROM levels LEFT JOIN durations USING (asset_id, first_ts) GROUP BY ALL
)
SELECT *, cycle_seconds / first_value(cycle_seconds IGNORE NULLS) OVER robot AS drift,
       if(speed IS NULL, NULL, cycle_seconds / first_value(cycle_seconds IGNORE NULLS) OVER paced) AS same_speed_drift
FROM measured
WINDOW robot AS (PARTITION BY asset_id ORDER BY first_ts), paced AS (PARTITION BY asset_id, speed ORDER BY first_ts)
