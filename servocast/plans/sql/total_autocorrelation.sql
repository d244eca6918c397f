SELECT a.asset_id, lag_steps::INT AS lag_steps, count(*) AS n,
       CASE WHEN min(a.total) < max(a.total) AND min(b.total) < max(b.total) THEN corr(a.total, b.total) END
           AS correlation
FROM (SELECT asset_id, seq, total, unnest(range(1, 101)) AS lag_steps FROM series) AS a
JOIN series AS b ON b.asset_id = a.asset_id AND b.seq = a.seq + lag_steps
GROUP BY a.asset_id, lag_steps
HAVING n >= 3
