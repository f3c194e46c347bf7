-- Breach episodes of consumer_lag_messages.
WITH samples AS (
  SELECT ts, namespace, pod, container, metric, any_value(labels) AS labels, value, min(received_at) AS received_at
  FROM metric_samples WHERE metric = 'consumer_lag_messages'
  GROUP BY ts, namespace, pod, container, metric, list_sort(map_entries(labels)), value
),
series AS (SELECT *, labels['consumer_group'] AS consumer_group FROM samples),
marked AS (
  SELECT *, coalesce(value > 1000 AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%'), false) AS breach,
         sum(CASE WHEN coalesce(value > 1000 AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%'), false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY namespace, pod, consumer_group ORDER BY ts, value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM series
)
SELECT namespace, pod, consumer_group, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples, max(value) AS peak
FROM marked WHERE breach
GROUP BY namespace, pod, consumer_group, episode
HAVING epoch_us(max(ts)) - epoch_us(min(ts)) >= 15 * 60 * 1000000
