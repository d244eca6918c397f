SELECT *, $instant_of_time_stamp AS ts, $number_of_tag_value AS number, $tag_value_is_missing AS missing
FROM (SELECT DISTINCT * FROM tag_readings) LEFT JOIN tags USING (tag_name)
