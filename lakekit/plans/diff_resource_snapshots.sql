-- Planned action per address from the declared and deployed snapshots.
WITH cur AS (
  SELECT * FROM resource_snapshots
  QUALIFY row_number() OVER (
    PARTITION BY snapshot, address
    ORDER BY captured_at DESC,
             array_to_string(list_transform(list_sort(map_entries(attributes)),
                             lambda e: e.key || '=' || coalesce(e.value, chr(0))), ',') DESC) = 1
),
d AS (SELECT * FROM cur WHERE snapshot = 'desired'),
a AS (SELECT * FROM cur WHERE snapshot = 'actual'),
diff AS (
  SELECT key AS address, coalesce(d_type, a_type) AS resource_type,
         CASE WHEN a_address IS NULL THEN 'create'
              WHEN d_address IS NULL AND a_type IN ('google_storage_bucket', 'google_bigquery_dataset') THEN 'blocked'
              WHEN d_address IS NULL THEN 'delete'
              WHEN len(ck) > 0 THEN 'update' ELSE 'noop' END AS action,
         CASE WHEN a_address IS NOT NULL AND d_address IS NOT NULL AND len(ck) > 0 THEN ck ELSE [] END AS changed_keys
  FROM (
    SELECT d.address AS d_address, a.address AS a_address, coalesce(d.address, a.address) AS key,
           d.resource_type AS d_type, a.resource_type AS a_type,
           list_sort(list_concat(
             list_filter(list_distinct(list_concat(map_keys(d.attributes), map_keys(a.attributes))),
                         lambda k: k <> 'labels.last_applied'
                           AND (list_contains(map_keys(d.attributes), k) <> list_contains(map_keys(a.attributes), k)
                                OR d.attributes[k] IS DISTINCT FROM a.attributes[k])),
             CASE WHEN d.resource_type IS DISTINCT FROM a.resource_type THEN ['resource_type'] ELSE [] END)) AS ck
    FROM d FULL OUTER JOIN a ON d.address = a.address
  ) x
)
SELECT address, resource_type, action, changed_keys FROM diff
