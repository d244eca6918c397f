SELECT asset_id, (seq - 1) // 100 AS block_no, min(ts) AS first_ts, max(ts) AS last_ts,
       list(total ORDER BY seq) AS x, list(label ORDER BY seq) AS y
FROM (SELECT *, lead(total) OVER (PARTITION BY asset_id ORDER BY seq) AS label FROM series)
GROUP BY asset_id, block_no
HAVING count(label) = 100
