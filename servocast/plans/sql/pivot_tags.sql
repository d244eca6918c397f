WITH winners AS (
    SELECT * FROM readings
    WHERE missing OR number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id, file_id, ts, tag_name ORDER BY record_no DESC) = 1
)
SELECT asset_id, file_id, ts, $zero_filled
FROM (SELECT asset_id, file_id, ts, $pivoted FROM winners GROUP BY ALL)
