-- Hourly counter increases through resets.
WITH samples AS (
  SELECT ts, namespace, pod, container, metric, any_value(labels) AS labels, value, min(received_at) AS received_at
  FROM metric_samples WHERE suffix(metric, '_total')
  GROUP BY ts, namespace, pod, container, metric, list_sort(map_entries(labels)), value
),
series AS (
  SELECT namespace, pod, metric, labels['code'] AS code, container, list_sort(map_entries(labels)) AS entries, ts, value FROM samples
  WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')
),
pairs AS (
  SELECT *, lag(value) OVER (PARTITION BY namespace, pod, container, metric, entries ORDER BY ts, value) AS prev FROM series
)
SELECT namespace, pod, metric, code, make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS hour,
       sum(CASE WHEN value >= prev THEN value - prev ELSE value END) AS increase,
       count(*) FILTER (WHERE value < prev) AS resets
FROM pairs WHERE prev IS NOT NULL
GROUP BY ALL
