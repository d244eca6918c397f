WITH arrivals AS (
    SELECT message_id, epoch_us(published_at) - epoch_us(ts) AS delay,
           row_number() OVER (PARTITION BY asset_id, ts, file_name ORDER BY message_id) > 1 AS repeated,
           max(epoch_us(ts)) OVER (PARTITION BY asset_id ORDER BY message_id) - epoch_us(ts) AS lateness
    FROM valid_messages
)
SELECT asset_id, count(*) AS messages, count(*) - count(delay) AS invalid, count(*) FILTER (repeated) AS repeats,
       count(*) FILTER (lateness > 0) AS out_of_order, max(lateness) AS max_lateness_us, max(delay) AS max_delay_us
FROM sensor_messages LEFT JOIN arrivals USING (message_id)
GROUP BY asset_id
