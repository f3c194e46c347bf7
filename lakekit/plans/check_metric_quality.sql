-- Quality checks over metric samples.
WITH c AS (
  SELECT 'value_not_null' AS check_name, count(*) AS total_rows, count(*) FILTER (WHERE value IS NULL) AS failed_rows FROM metric_samples
  UNION ALL SELECT 'value_is_number', count(*), count(*) FILTER (WHERE (CAST(value AS VARCHAR) ILIKE '%nan%')) FROM metric_samples
  UNION ALL SELECT 'sample_unique', count(*), count(*) - count(DISTINCT (ts, namespace, pod, metric, list_sort(map_entries(labels)))) FROM metric_samples
  UNION ALL SELECT 'namespace_watched', count(*), count(*) FILTER (WHERE namespace NOT IN ('monitoring', 'kafka', 'spark', 'airflow', 'ingest-api', 'cert-manager', 'external-secrets')) FROM metric_samples
  UNION ALL SELECT 'received_after_ts', count(*), count(*) FILTER (WHERE received_at < ts) FROM metric_samples
)
SELECT check_name, total_rows, failed_rows, failed_rows = 0 AS passed FROM c
