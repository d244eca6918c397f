SELECT file_id, min(record_no) AS first_record, asset_id, time_stamp, tag_name, tag_value,
       count(DISTINCT record_no) AS copies
FROM tag_readings
GROUP BY ALL
