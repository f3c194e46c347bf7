-- Arrivals of an event in one feed without one in the other within two days, once both feeds are two days further.
WITH objects AS (
  SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
                      THEN CAST(body AS JSON) END AS j
  FROM ingest_lines
),
fields AS (
  SELECT *,
         json_type(j, '$.event_id') IN ('UBIGINT', 'BIGINT') AS eid_ok,
         json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT') AS uid_ok,
         json_type(j, '$.event_type') = 'VARCHAR' AS et_ok,
         CASE WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(json_extract_string(j, '$.ts') AS TIMESTAMPTZ) END AS ts_v
  FROM objects
),
decoded AS (
  SELECT * EXCLUDE (j, eid_ok, uid_ok, et_ok, ts_v, ok),
         CASE WHEN ok THEN CAST(json_extract(j, '$.event_id') AS BIGINT) END AS event_id,
         CASE WHEN ok THEN CAST(json_extract(j, '$.user_id') AS BIGINT) END AS user_id,
         CASE WHEN ok THEN lower(trim(json_extract_string(j, '$.event_type'))) END AS event_type,
         CASE WHEN ok THEN ts_v END AS ts,
         CASE WHEN ok AND json_type(j, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value,
         CASE WHEN ok AND json_type(j, '$.props.task_id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(j, '$.props.task_id') AS BIGINT) END AS task_id,
         CASE WHEN ok AND json_type(j, '$.props.lang') = 'VARCHAR' THEN json_extract_string(j, '$.props.lang') END AS lang,
         CASE WHEN ok AND json_type(j, '$.props.note') = 'VARCHAR' THEN json_extract_string(j, '$.props.note') END AS note
  FROM (SELECT *, CASE WHEN j IS NULL THEN 'malformed'
                       WHEN coalesce(eid_ok AND uid_ok AND et_ok, false) AND ts_v IS NOT NULL THEN 'ok'
                       ELSE 'missing_field' END AS status,
               j IS NOT NULL AND coalesce(eid_ok AND uid_ok AND et_ok, false) AND ts_v IS NOT NULL AS ok
        FROM fields)
),
t_objects AS (
  SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false)
                      THEN CAST(txt AS JSON) END AS j
  FROM (SELECT key, value AS raw_bytes, topic, "partition", "offset", "timestamp", decode(value) AS txt FROM topic_records)
),
t_fields AS (
  SELECT *,
         json_type(j, '$.event_id') IN ('UBIGINT', 'BIGINT') AS eid_ok,
         json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT') AS uid_ok,
         json_type(j, '$.event_type') = 'VARCHAR' AS et_ok,
         CASE WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(json_extract_string(j, '$.ts') AS TIMESTAMPTZ) END AS ts_v
  FROM t_objects
),
t_decoded AS (
  SELECT * EXCLUDE (j, eid_ok, uid_ok, et_ok, ts_v, ok),
         CASE WHEN ok THEN CAST(json_extract(j, '$.event_id') AS BIGINT) END AS event_id,
         CASE WHEN ok THEN CAST(json_extract(j, '$.user_id') AS BIGINT) END AS user_id,
         CASE WHEN ok THEN lower(trim(json_extract_string(j, '$.event_type'))) END AS event_type,
         CASE WHEN ok THEN ts_v END AS ts,
         CASE WHEN ok AND json_type(j, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value,
         CASE WHEN ok AND json_type(j, '$.props.task_id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(j, '$.props.task_id') AS BIGINT) END AS task_id,
         CASE WHEN ok AND json_type(j, '$.props.lang') = 'VARCHAR' THEN json_extract_string(j, '$.props.lang') END AS lang,
         CASE WHEN ok AND json_type(j, '$.props.note') = 'VARCHAR' THEN json_extract_string(j, '$.props.note') END AS note
  FROM (SELECT *, CASE WHEN j IS NULL THEN 'malformed'
                       WHEN coalesce(eid_ok AND uid_ok AND et_ok, false) AND ts_v IS NOT NULL THEN 'ok'
                       ELSE 'missing_field' END AS status,
               j IS NOT NULL AND coalesce(eid_ok AND uid_ok AND et_ok, false) AND ts_v IS NOT NULL AS ok
        FROM t_fields)
),
landing AS (SELECT event_id, received_at AS arrived FROM decoded WHERE status = 'ok'),
topic AS (SELECT event_id, "timestamp" AS arrived FROM t_decoded WHERE status = 'ok'),
due AS (SELECT least((SELECT max(arrived) FROM landing), (SELECT max(arrived) FROM topic)) - INTERVAL 2 DAY AS until),
alone AS (
  SELECT event_id, 'landing' AS found_in, arrived FROM landing l
  WHERE NOT EXISTS (SELECT 1 FROM topic t WHERE t.event_id = l.event_id AND t.arrived BETWEEN l.arrived - INTERVAL 2 DAY AND l.arrived + INTERVAL 2 DAY)
  UNION ALL
  SELECT event_id, 'topic', arrived FROM topic t
  WHERE NOT EXISTS (SELECT 1 FROM landing l WHERE t.event_id = l.event_id AND l.arrived BETWEEN t.arrived - INTERVAL 2 DAY AND t.arrived + INTERVAL 2 DAY)
)
SELECT event_id, found_in, count(*) AS arrivals, min(arrived) AS first_arrival FROM alone, due WHERE arrived < until GROUP BY ALL
