-- Daily pods seen, failed reports and availability per namespace.
WITH samples AS (
  SELECT ts, namespace, pod, container, metric, any_value(labels) AS labels, value, min(received_at) AS received_at
  FROM metric_samples WHERE metric = 'up'
  GROUP BY ts, namespace, pod, container, metric, list_sort(map_entries(labels)), value
),
p AS (SELECT namespace, CAST(ts AS DATE) AS day, count(DISTINCT pod_uid) AS pods_seen,
             count(*) FILTER (WHERE phase = 'Failed') AS failed_events FROM pod_events GROUP BY ALL),
u AS (SELECT namespace, CAST(ts AS DATE) AS day,
             avg(value) FILTER (WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')) AS up_ratio FROM samples GROUP BY ALL)
SELECT coalesce(p.namespace, u.namespace) AS namespace, coalesce(p.day, u.day) AS day,
       coalesce(p.pods_seen, 0) AS pods_seen, coalesce(p.failed_events, 0) AS failed_events, u.up_ratio
FROM p FULL OUTER JOIN u ON p.namespace = u.namespace AND p.day = u.day
