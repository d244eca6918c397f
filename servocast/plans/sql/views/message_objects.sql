WITH objects AS (
    SELECT * FROM sensor_messages WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), last_fields AS (
    SELECT message_id, field.key AS tag_name, arg_max(field.value, field.id) AS value
    FROM objects, json_each(CASE WHEN json_valid(payload) THEN payload END) AS field
    GROUP BY ALL
), fields AS (
    SELECT *, CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$$' END AS text,
           CASE WHEN isfinite(try_cast(value::VARCHAR AS DOUBLE)) THEN try_cast(value::VARCHAR AS DOUBLE) END AS number
    FROM last_fields LEFT JOIN tags USING (tag_name)
), wide AS (
    SELECT message_id, asset_id, published_at,
           max(text) FILTER (tag_name = 'filename') AS file_name,
           max(text) FILTER (tag_name = 'TimeStamp') AS time_stamp,
           28 - count(number) FILTER (channel IS NOT NULL) AS missing_channels,
           count(*) FILTER (channel IS NULL AND tag_name NOT IN ('filename', 'TimeStamp')) AS extra_fields,
           $pivoted
    FROM objects LEFT JOIN fields USING (message_id)
    GROUP BY message_id, asset_id, published_at
)
SELECT *, $instant_of_time_stamp AS ts, $wire_total AS total FROM wide
