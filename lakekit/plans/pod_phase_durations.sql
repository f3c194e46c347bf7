-- Time per pod and phase from consecutive reports.
SELECT pod_uid, phase, count(*) AS spells, sum((epoch_us(next_ts) - epoch_us(ts)) / 1000000.0) AS seconds
FROM (SELECT *, lead(ts) OVER (PARTITION BY pod_uid ORDER BY ts, event_id) AS next_ts FROM pod_events)
WHERE next_ts IS NOT NULL
GROUP BY ALL
