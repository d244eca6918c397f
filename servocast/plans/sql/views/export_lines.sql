SELECT file_id, asset_id, line_no, string_split(lines[1], ',') AS header, string_split(line, ',') AS fields
FROM (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_id, asset_id, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM history_files)
)
WHERE line_no > 1 AND line <> ''
