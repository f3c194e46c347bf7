-- Firewall verdict of every flow.
WITH flows AS (
  SELECT flow_id, src_ip, protocol, dst_port, target_tags, valid, CASE WHEN valid THEN TRY_CAST(split_part(src_ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(src_ip, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(src_ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(src_ip, '.', 4) AS BIGINT) END AS ip
  FROM (SELECT *, coalesce(regexp_full_match(src_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])'), false) AS valid FROM flow_logs)
),
rules AS (
  SELECT rule_name, priority, lower(action) AS action, list_transform(protocols, lambda x: lower(trim(x))) AS protocols,
         ports, target_tags, p,
         (a // (1::BIGINT << (32 - p))) * (1::BIGINT << (32 - p)) AS lo,
         (a // (1::BIGINT << (32 - p))) * (1::BIGINT << (32 - p)) + (1::BIGINT << (32 - p)) - 1 AS hi
  FROM (SELECT *, CAST(split_part(cidr, '/', 2) AS INTEGER) AS p, TRY_CAST(split_part(split_part(cidr, '/', 1), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(split_part(cidr, '/', 1), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(split_part(cidr, '/', 1), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(split_part(cidr, '/', 1), '.', 4) AS BIGINT) AS a
        FROM (SELECT *, unnest(source_ranges) AS cidr FROM firewall_rules WHERE NOT disabled))
),
matches AS (
  SELECT DISTINCT f.flow_id, r.rule_name, r.priority, r.action
  FROM flows f JOIN rules r ON f.ip BETWEEN r.lo AND r.hi
  WHERE list_contains(r.protocols, lower(trim(f.protocol)))
    AND (len(r.ports) = 0 OR len(list_filter(r.ports, lambda x: f.dst_port BETWEEN
            TRY_CAST(split_part(x, '-', 1) AS INTEGER)
            AND TRY_CAST(CASE WHEN contains(x, '-') THEN split_part(x, '-', 2) ELSE x END AS INTEGER))) > 0)
    AND (len(r.target_tags) = 0 OR len(list_intersect(r.target_tags, coalesce(f.target_tags, []))) > 0)
),
winners AS (
  SELECT flow_id,
         arg_min(rule_name, (priority, CASE WHEN action = 'deny' THEN 0 ELSE 1 END, rule_name)) AS rule_name,
         arg_min(action, (priority, CASE WHEN action = 'deny' THEN 0 ELSE 1 END, rule_name)) AS action,
         count(*) AS n
  FROM matches GROUP BY flow_id
),
verdicts AS (
  SELECT f.*, CASE WHEN NOT f.valid THEN 'invalid' WHEN w.rule_name IS NULL THEN 'unmatched'
                   WHEN w.action = 'deny' THEN 'denied' ELSE 'allowed' END AS verdict,
         w.rule_name, CAST(coalesce(w.n, 0) AS INTEGER) AS matches
  FROM flows f LEFT JOIN winners w USING (flow_id)
)
SELECT flow_id, verdict, rule_name, matches FROM verdicts
