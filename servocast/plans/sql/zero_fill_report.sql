WITH frames AS (
    SELECT asset_id, file_id, row_number() OVER (PARTITION BY asset_id ORDER BY ts, file_id) AS frame_no, $pivoted
    FROM readings
    GROUP BY asset_id, file_id, ts
), cells AS (
    SELECT *, frame_no - max(if(number IS NULL, 0, frame_no)) OVER (PARTITION BY asset_id, channel ORDER BY frame_no)
              AS dropout
    FROM frames UNPIVOT INCLUDE NULLS (number FOR channel IN ($channels))
), logged AS (
    SELECT DISTINCT asset_id, file_id, channel, true AS in_file FROM readings
)
SELECT asset_id, channel, count(*) AS frames, count(*) - count(number) AS filled, max(dropout) AS longest_dropout,
       count(DISTINCT file_id) FILTER (in_file IS NULL) AS files_without
FROM cells LEFT JOIN logged USING (asset_id, file_id, channel)
GROUP BY ALL
