WITH steps AS (
    SELECT asset_id, seq, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY asset_id ORDER BY seq) AS step
    FROM series
), usual AS (
    SELECT asset_id, list(step ORDER BY step)[(count(*) + 1) // 2] AS usual_step_us
    FROM steps
    WHERE step > 0
    GROUP BY asset_id
), windows AS (
    SELECT *, max(step) OVER (PARTITION BY asset_id ORDER BY seq ROWS 98 PRECEDING) AS longest_in_window
    FROM steps JOIN usual USING (asset_id)
)
SELECT asset_id, usual_step_us, count(*) FILTER (step > 10 * usual_step_us) AS gaps, max(step) AS longest_step_us,
       count(*) FILTER (seq >= 100) AS full_windows,
       count(*) FILTER (seq >= 100 AND longest_in_window > 10 * usual_step_us) AS windows_with_gap
FROM windows
GROUP BY asset_id, usual_step_us
