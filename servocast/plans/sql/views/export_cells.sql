SELECT *, $number_of_tag_value AS number, $tag_value_is_missing AS missing
FROM (
    SELECT file_id, line_no, generate_subscripts(header, 1) AS column_no,
           unnest(header) AS tag_name, unnest(fields) AS tag_value
    FROM export_lines
    WHERE len(fields) = len(header)
) LEFT JOIN tags USING (tag_name)
