SELECT file_id, record_no, asset_id, ts, tag_name, if(missing, 0, number) AS reading,
       CASE WHEN ts IS NULL THEN 'bad_time' WHEN coalesce(tag_name, '') = '' THEN 'no_tag'
            WHEN missing THEN 'filled' WHEN number IS NULL THEN 'bad_value' ELSE 'ok' END AS verdict
FROM typed_records
