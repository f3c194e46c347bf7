-- Audited calls per UTC day, workload and most specific range holding the caller address.
WITH ranges AS (
  SELECT range_name, p,
         (a // (1::BIGINT << (32 - p))) * (1::BIGINT << (32 - p)) AS lo,
         (a // (1::BIGINT << (32 - p))) * (1::BIGINT << (32 - p)) + (1::BIGINT << (32 - p)) - 1 AS hi
  FROM (SELECT range_name, CAST(split_part(cidr, '/', 2) AS INTEGER) AS p,
               TRY_CAST(split_part(split_part(cidr, '/', 1), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(split_part(cidr, '/', 1), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(split_part(cidr, '/', 1), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(split_part(cidr, '/', 1), '.', 4) AS BIGINT) AS a
        FROM ip_ranges)
),
calls AS (
  SELECT ts, namespace, k8s_sa, status, caller_ip,
         CASE WHEN valid THEN TRY_CAST(split_part(caller_ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(caller_ip, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(caller_ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(caller_ip, '.', 4) AS BIGINT) END AS ip
  FROM (SELECT *, coalesce(regexp_full_match(caller_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])'), false) AS valid FROM access_audit)
),
labelled AS (
  SELECT c.*,
         (SELECT r.range_name FROM ranges r WHERE c.ip BETWEEN r.lo AND r.hi ORDER BY r.p DESC, r.range_name LIMIT 1) AS caller_range
  FROM calls c
)
SELECT CAST(ts AS DATE) AS day, namespace, k8s_sa, caller_range,
       count(*) AS calls,
       count(DISTINCT caller_ip) AS callers,
       count(*) FILTER (WHERE status = 'PERMISSION_DENIED') AS denied_calls
FROM labelled
GROUP BY ALL
