WITH typed AS (
    SELECT file_id, column_no,
           bool_or(number IS NULL AND NOT missing) OR bool_and(regexp_full_match(tag_value, ' *[+-]?\d+ *')) AS dropped
    FROM export_cells
    WHERE channel IS NOT NULL
    GROUP BY file_id, column_no, channel
    QUALIFY column_no = min(column_no) OVER (PARTITION BY file_id, channel)
), sums AS (
    SELECT file_id, line_no, count(*) FILTER (dropped) AS dropped_channels, sum(number) FILTER (NOT dropped) AS kept
    FROM export_cells JOIN typed USING (file_id, column_no)
    GROUP BY ALL
)
SELECT file_id, line_no, asset_id, ts, coalesce(dropped_channels, 0)::INT AS left_out,
       $wire_total AS total, coalesce(kept, 0) AS inferred_total
FROM export_frames LEFT JOIN sums USING (file_id, line_no)
WHERE verdict = 'good'
