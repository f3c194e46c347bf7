-- Five pods with the highest peak memory per day.
SELECT day, CAST(rank AS INTEGER) AS rank, namespace, pod, peak_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY peak_bytes DESC, namespace, pod) AS rank FROM (
    SELECT CAST(ts AS DATE) AS day, namespace, pod, max(value) AS peak_bytes FROM metric_samples
    WHERE metric = 'container_memory_working_set_bytes' AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%')
    GROUP BY ALL))
WHERE rank <= 5
