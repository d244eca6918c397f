SELECT asset_id, row_number() OVER arrival AS seq, message_id, ts,
       list(total) OVER (arrival ROWS 99 PRECEDING) AS totals
FROM valid_messages
WINDOW arrival AS (PARTITION BY asset_id ORDER BY message_id)
QUALIFY seq >= 100
