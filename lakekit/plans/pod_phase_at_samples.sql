-- Metric samples with their pod's latest report at or before them.
WITH reports AS (SELECT namespace, pod, ts, arg_max({'pod_uid': pod_uid, 'phase': phase}, event_id) AS r FROM pod_events GROUP BY ALL)
SELECT s.*, p.r.pod_uid AS pod_uid, p.r.phase AS phase, p.ts AS reported_at
FROM metric_samples s ASOF LEFT JOIN reports p ON s.namespace = p.namespace AND s.pod = p.pod AND s.ts >= p.ts
