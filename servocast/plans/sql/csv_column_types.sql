SELECT file_id, column_no::INT AS column_no, tag_name AS column_name, count(number) AS numbers,
       count(*) FILTER (export_cells.missing) AS missing,
       count(*) FILTER (number IS NULL AND NOT export_cells.missing) AS bad,
       CASE WHEN bad > 0 THEN 'string' WHEN bool_and(regexp_full_match(tag_value, ' *[+-]?\d+ *')) THEN 'integer'
            ELSE 'double' END AS inferred_type,
       channel IS NOT NULL AND inferred_type <> 'double' AS left_out
FROM export_cells
GROUP BY file_id, column_no, tag_name, channel
