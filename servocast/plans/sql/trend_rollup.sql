WITH grained AS (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM charted_cells WHERE value IS NOT NULL
)
SELECT asset_id, channel, grain, timezone('UTC', date_trunc(grain, timezone('UTC', ts))) AS bucket_start,
       count(*) AS points, first(value ORDER BY ts, row_id) AS opening, last(value ORDER BY ts, row_id) AS closing,
       min(value) AS low, max(value) AS high, avg(value) AS mean
FROM grained
GROUP BY ALL
