SELECT asset_id, file_id, time_stamp, tag_name, count(DISTINCT coalesce(tag_value, '')) AS variants,
       min(number) AS low, max(number) AS high, count(number) = count(*) AND low = high AS spelling_only
FROM readings
GROUP BY asset_id, file_id, time_stamp, tag_name
HAVING variants > 1
