-- The landed metric table without days that end at or before the retention cutoff.
WITH samples AS (
  SELECT ts, namespace, pod, container, metric, any_value(labels) AS labels, value, min(received_at) AS received_at
  FROM metric_samples
  GROUP BY ts, namespace, pod, container, metric, list_sort(map_entries(labels)), value
)
SELECT *, CAST(ts AS DATE) AS day FROM samples
WHERE CAST(ts AS DATE) + INTERVAL 1 DAY > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY
