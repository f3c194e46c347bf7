-- Next state version: declared rows win, undeclared rows go unless their deletion is blocked.
WITH cur AS (
  SELECT * FROM resource_snapshots
  QUALIFY row_number() OVER (
    PARTITION BY snapshot, address
    ORDER BY captured_at DESC,
             array_to_string(list_transform(list_sort(map_entries(attributes)),
                             lambda e: e.key || '=' || coalesce(e.value, chr(0))), ',') DESC) = 1
),
d AS (SELECT * FROM cur WHERE snapshot = 'desired'),
a AS (SELECT * FROM cur WHERE snapshot = 'actual')
SELECT address, resource_type, attributes, 'desired' AS origin FROM d
UNION ALL
SELECT address, resource_type, attributes, 'actual' FROM a
WHERE address NOT IN (SELECT address FROM d)
  AND resource_type IN ('google_storage_bucket', 'google_bigquery_dataset')
