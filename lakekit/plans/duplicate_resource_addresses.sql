-- Addresses occurring more than once within one snapshot.
SELECT snapshot, address, count(*) AS rows,
       count(DISTINCT (resource_type, list_sort(map_entries(attributes)), prevent_destroy, captured_at)) AS distinct_rows,
       min(captured_at) AS first_captured, max(captured_at) AS last_captured
FROM resource_snapshots
GROUP BY snapshot, address
HAVING count(*) > 1
