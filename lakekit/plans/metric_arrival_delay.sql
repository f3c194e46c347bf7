-- Arrival delay of metric samples per hour of ts and namespace; a repeated sample counts once,
-- at its earliest received_at.
WITH samples AS (
  SELECT ts, namespace, min(received_at) AS received_at
  FROM metric_samples
  GROUP BY ts, namespace, pod, container, metric, list_sort(map_entries(labels)), value
), delays AS (
  SELECT make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS hour_start, namespace,
         epoch_us(received_at) - epoch_us(ts) AS delay_us
  FROM samples
)
SELECT hour_start, namespace,
       count(*) AS samples,
       count(*) FILTER (WHERE delay_us > 600000000) AS late_samples,
       count(*) FILTER (WHERE delay_us < 0) AS early_samples,
       avg(delay_us) / 1e6 AS avg_delay_seconds,
       max(delay_us) / 1e6 AS max_delay_seconds
FROM delays GROUP BY ALL
