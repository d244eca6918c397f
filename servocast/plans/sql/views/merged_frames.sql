WITH winners AS (
    SELECT *, count(DISTINCT file_id) OVER (PARTITION BY asset_id, ts) AS files
    FROM readings
    WHERE channel IS NOT NULL AND number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id, ts, channel ORDER BY file_id DESC, record_no DESC) = 1
)
SELECT asset_id, ts, files, count(*)::INT AS channels, $pivoted FROM winners GROUP BY asset_id, ts, files
