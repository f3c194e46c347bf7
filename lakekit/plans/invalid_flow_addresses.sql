-- Flows grouped by malformed source address text.
SELECT src_ip, count(*) AS flows, sum(bytes) AS bytes, min(start_time) AS first_seen
FROM flow_logs
WHERE NOT coalesce(regexp_full_match(src_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])'), false)
GROUP BY src_ip
