WITH candidates AS (
    SELECT asset_id, ts, file_id, line_no, $channels FROM export_frames WHERE verdict = 'good'
    UNION ALL BY NAME
    SELECT asset_id, ts, row_id, $pivoted
    FROM (SELECT *, value AS number FROM history_cells WHERE ts IS NOT NULL)
    GROUP BY ALL
)
SELECT asset_id, ts,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN count(row_id) OVER frame = 0 THEN 'inserted' ELSE 'updated' END
           AS origin,
       file_id, $channels
FROM candidates
WINDOW frame AS (PARTITION BY asset_id, ts)
QUALIFY row_number() OVER (frame ORDER BY file_id DESC NULLS LAST, line_no DESC, row_id DESC) = 1
