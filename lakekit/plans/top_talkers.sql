-- The ten valid source addresses with the most bytes.
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, src_ip) AS INTEGER) AS rank, src_ip, bytes, flows
FROM (SELECT src_ip, sum(bytes) AS bytes, count(*) AS flows FROM flow_logs
      WHERE coalesce(regexp_full_match(src_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])'), false) GROUP BY src_ip)
ORDER BY bytes DESC, src_ip
LIMIT 10
