-- Most specific configured range containing each flow's source address.
WITH ranges AS (
  SELECT range_name, p,
         (a // (1::BIGINT << (32 - p))) * (1::BIGINT << (32 - p)) AS lo,
         (a // (1::BIGINT << (32 - p))) * (1::BIGINT << (32 - p)) + (1::BIGINT << (32 - p)) - 1 AS hi
  FROM (SELECT range_name, CAST(split_part(cidr, '/', 2) AS INTEGER) AS p,
               TRY_CAST(split_part(split_part(cidr, '/', 1), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(split_part(cidr, '/', 1), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(split_part(cidr, '/', 1), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(split_part(cidr, '/', 1), '.', 4) AS BIGINT) AS a
        FROM ip_ranges)
),
flows AS (
  SELECT flow_id, src_ip, valid, CASE WHEN valid THEN TRY_CAST(split_part(src_ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(src_ip, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(src_ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(src_ip, '.', 4) AS BIGINT) END AS ip
  FROM (SELECT *, coalesce(regexp_full_match(src_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])'), false) AS valid FROM flow_logs)
),
labelled AS (
  SELECT f.*,
         (SELECT r.range_name FROM ranges r WHERE f.ip BETWEEN r.lo AND r.hi ORDER BY r.p DESC, r.range_name LIMIT 1) AS range_name,
         (SELECT r.p FROM ranges r WHERE f.ip BETWEEN r.lo AND r.hi ORDER BY r.p DESC, r.range_name LIMIT 1) AS prefix_len
  FROM flows f
)
SELECT flow_id, src_ip, valid, range_name, CAST(prefix_len AS INTEGER) AS prefix_len
FROM labelled
