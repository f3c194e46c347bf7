-- Metric samples with repeats kept once (earliest arrival) and their UTC day.
WITH samples AS (
  SELECT ts, namespace, pod, container, metric, any_value(labels) AS labels, value, min(received_at) AS received_at
  FROM metric_samples
  GROUP BY ts, namespace, pod, container, metric, list_sort(map_entries(labels)), value
)
SELECT *, CAST(ts AS DATE) AS day FROM samples
