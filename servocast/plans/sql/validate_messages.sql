SELECT message_id, sent.asset_id,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN missing_channels IS NULL THEN 'not_object'
            WHEN ts IS NULL THEN 'bad_time' ELSE 'valid' END AS verdict,
       ts, missing_channels::INT AS missing_channels, extra_fields::INT AS extra_fields
FROM sensor_messages AS sent LEFT JOIN message_objects USING (message_id)
