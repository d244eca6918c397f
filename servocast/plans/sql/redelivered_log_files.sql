WITH times AS (
    SELECT *, count(*) OVER (PARTITION BY asset_id, file_id) AS frames
    FROM (SELECT DISTINCT asset_id, file_id, ts FROM readings)
), shared AS (
    SELECT own.*, earlier.file_id AS earlier_id,
           count(*) OVER (PARTITION BY own.asset_id, own.file_id, earlier.file_id) AS shares
    FROM times AS own
    JOIN times AS earlier ON earlier.asset_id = own.asset_id AND earlier.ts = own.ts AND earlier.file_id < own.file_id
)
SELECT asset_id, file_id, frames, count(DISTINCT ts) AS seen_frames,
       first(earlier_id ORDER BY shares DESC, earlier_id) AS original_file_id, seen_frames = frames AS redelivered
FROM shared
GROUP BY asset_id, file_id, frames
