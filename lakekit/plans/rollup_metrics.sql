-- Five-minute rollup per namespace and metric, repeats counted once.
WITH samples AS (
  SELECT ts, namespace, pod, container, metric, any_value(labels) AS labels, value, min(received_at) AS received_at
  FROM metric_samples 
  GROUP BY ts, namespace, pod, container, metric, list_sort(map_entries(labels)), value
)
SELECT make_timestamp(epoch_us(ts) // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us(ts) // 300000000 * 300000000 + 300000000) AS window_end,
       namespace, metric,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')) AS samples,
       sum(value) FILTER (WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')) AS value_sum,
       min(value) FILTER (WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')) AS value_min,
       max(value) FILTER (WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')) AS value_max
FROM samples GROUP BY ALL
