-- Daily calls per workload by verdict and denial.
WITH v AS (
  SELECT a.*, CASE WHEN s.account IS NULL THEN 'unbound'
                   WHEN list_contains(s.roles, a.role) THEN 'granted' ELSE 'not_granted' END AS verdict
  FROM access_audit a LEFT JOIN service_accounts s ON a.namespace = s.namespace AND a.k8s_sa = s.k8s_sa
)
SELECT CAST(ts AS DATE) AS day, namespace, k8s_sa, count(*) AS calls,
       count(*) FILTER (WHERE verdict = 'granted') AS granted,
       count(*) FILTER (WHERE verdict = 'not_granted') AS not_granted,
       count(*) FILTER (WHERE verdict = 'unbound') AS unbound,
       count(*) FILTER (WHERE status = 'PERMISSION_DENIED') AS denied,
       count(*) FILTER (WHERE status = 'PERMISSION_DENIED' AND verdict = 'granted') AS denied_but_granted
FROM v GROUP BY ALL
