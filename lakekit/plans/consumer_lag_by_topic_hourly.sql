-- Hourly consumer lag per topic and consumer group, repeats counted once.
WITH samples AS (
  SELECT ts, namespace, pod, container, metric, any_value(labels) AS labels, value
  FROM metric_samples WHERE metric = 'consumer_lag_messages'
  GROUP BY ts, namespace, pod, container, metric, list_sort(map_entries(labels)), value
)
SELECT labels['topic'] AS topic, labels['consumer_group'] AS consumer_group,
       make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS hour,
       count(*) AS samples, max(value) AS max_lag, avg(value) AS avg_lag
FROM samples
WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')
GROUP BY ALL
