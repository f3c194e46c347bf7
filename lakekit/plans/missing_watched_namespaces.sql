-- Watched namespaces without pod events, per day.
WITH days AS (
  SELECT CAST(unnest(generate_series(min(CAST(ts AS DATE)), max(CAST(ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM pod_events
),
grid AS (SELECT day, unnest(['monitoring', 'kafka', 'spark', 'airflow', 'ingest-api', 'cert-manager', 'external-secrets']) AS namespace FROM days)
SELECT day, namespace FROM grid
EXCEPT ALL
SELECT DISTINCT CAST(ts AS DATE), namespace FROM pod_events
