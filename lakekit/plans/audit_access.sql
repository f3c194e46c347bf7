-- Account and access verdict of every audited call.
SELECT a.audit_id, s.account,
       CASE WHEN s.account IS NULL THEN 'unbound'
            WHEN list_contains(s.roles, a.role) THEN 'granted'
            ELSE 'not_granted' END AS verdict
FROM access_audit a
LEFT JOIN service_accounts s ON a.namespace = s.namespace AND a.k8s_sa = s.k8s_sa
