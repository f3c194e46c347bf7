-- Granted calls per (account, role) grant.
WITH grants AS (SELECT DISTINCT account, unnest(roles) AS role FROM service_accounts),
used AS (
  SELECT s.account, a.role, count(*) AS calls, max(a.ts) AS last_used
  FROM access_audit a JOIN service_accounts s ON a.namespace = s.namespace AND a.k8s_sa = s.k8s_sa
  WHERE list_contains(s.roles, a.role)
  GROUP BY ALL
)
SELECT g.account, g.role, coalesce(u.calls, 0) AS calls, u.last_used, coalesce(u.calls, 0) = 0 AS unused
FROM grants g LEFT JOIN used u USING (account, role)
