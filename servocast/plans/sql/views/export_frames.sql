WITH first_cells AS (
    SELECT * FROM export_cells
    QUALIFY column_no = min(column_no) OVER (PARTITION BY file_id, line_no, tag_name)
), complete AS (
    SELECT file_id, line_no, max(tag_value) FILTER (tag_name = 'TimeStamp') AS time_stamp,
           bool_or(channel IS NOT NULL AND number IS NULL AND NOT missing) AS has_bad_value, $pivoted
    FROM first_cells
    GROUP BY file_id, line_no
)
SELECT file_id, line_no, asset_id, $instant_of_time_stamp AS ts, $channels,
       CASE WHEN len(fields) <> len(header) THEN 'field_count' WHEN ts IS NULL THEN 'bad_time'
            WHEN has_bad_value THEN 'bad_value' ELSE 'good' END AS verdict
FROM export_lines LEFT JOIN complete USING (file_id, line_no)
