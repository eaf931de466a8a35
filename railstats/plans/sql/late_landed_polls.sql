-- Successful polls overtaken by newer polls that landed earlier (DuckDB, over poll_log).
SELECT p.poll_id, p.resource, timezone('UTC', p.requested_at) AS requested_at, timezone('UTC', p.landed_at) AS landed_at,
       CAST(epoch(p.landed_at) - epoch(p.requested_at) AS BIGINT) AS lag_seconds,
       count(*) AS n_overtaken_by
FROM poll_log p JOIN poll_log o ON o.poll_id > p.poll_id AND o.landed_at < p.landed_at
WHERE p.landed_at IS NOT NULL AND o.landed_at IS NOT NULL
GROUP BY ALL
