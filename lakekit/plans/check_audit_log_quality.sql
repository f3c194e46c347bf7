-- Quality checks over the access audit log.
WITH c AS (
  SELECT 'audit_id_unique' AS check_name, count(*) AS total_rows, count(audit_id) - count(DISTINCT audit_id) AS failed_rows FROM access_audit
  UNION ALL SELECT 'namespace_not_null', count(*), count(*) FILTER (WHERE namespace IS NULL) FROM access_audit
  UNION ALL SELECT 'status_accepted', count(*), count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('OK', 'PERMISSION_DENIED')) FROM access_audit
  UNION ALL SELECT 'role_prefixed', count(*), count(*) FILTER (WHERE role IS NOT NULL AND NOT starts_with(role, 'roles/')) FROM access_audit
  UNION ALL SELECT 'workload_known', count(*), count(*) FILTER (WHERE namespace IS NOT NULL AND k8s_sa IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM service_accounts s WHERE s.namespace = a.namespace AND s.k8s_sa = a.k8s_sa)) FROM access_audit a
)
SELECT check_name, total_rows, failed_rows, failed_rows = 0 AS passed FROM c
