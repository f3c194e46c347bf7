-- Denied calls per method, resource and access verdict.
WITH v AS (
  SELECT a.*, CASE WHEN s.account IS NULL THEN 'unbound'
                   WHEN list_contains(s.roles, a.role) THEN 'granted' ELSE 'not_granted' END AS verdict
  FROM access_audit a LEFT JOIN service_accounts s ON a.namespace = s.namespace AND a.k8s_sa = s.k8s_sa
)
SELECT method, resource, verdict, count(*) AS denied, count(DISTINCT (namespace, k8s_sa)) AS workloads
FROM v WHERE status = 'PERMISSION_DENIED'
GROUP BY ALL
