WITH measured AS (
    SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS n,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
               AS correlation
    FROM history_cells AS a JOIN history_cells AS b ON a.row_id = b.row_id AND a.wire_place < b.wire_place
    WHERE a.moving AND a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT a.channel AS channel_a, b.channel AS channel_b FROM tags AS a JOIN tags AS b ON a.wire_place < b.wire_place
)
SELECT channel_a, channel_b, coalesce(n, 0) AS n, correlation
FROM pairs LEFT JOIN measured USING (channel_a, channel_b)
