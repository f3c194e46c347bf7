-- Samples of the watched namespaces.
SELECT * FROM metric_samples WHERE namespace IN ('monitoring', 'kafka', 'spark', 'airflow', 'ingest-api', 'cert-manager', 'external-secrets')
