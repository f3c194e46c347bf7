-- Event ids decoded in only one feed: the topic's first record or the landing's curated copy.
WITH topic_objects AS (
  SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false)
                      THEN CAST(txt AS JSON) END AS j
  FROM (SELECT topic, "partition", "offset", "timestamp", decode(value) AS txt FROM topic_records)
),
line_objects AS (
  SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
                      THEN CAST(body AS JSON) END AS j
  FROM ingest_lines
  WHERE batch_id IN (SELECT batch_id FROM ingest_batches WHERE committed_at IS NOT NULL)
),
objects AS (
  SELECT 'topic' AS side, j, "timestamp" AS t_ts, topic AS t_topic, "partition" AS t_part, "offset" AS t_off,
         NULL::TIMESTAMPTZ AS l_recv, NULL::VARCHAR AS l_batch, NULL::VARCHAR AS l_file, NULL::INTEGER AS l_line
  FROM topic_objects
  UNION ALL
  SELECT 'landing', j, NULL, NULL, NULL, NULL, received_at, batch_id, file_name, line_no FROM line_objects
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
  SELECT side, t_ts, t_topic, t_part, t_off, l_recv, l_batch, l_file, l_line,
         CAST(json_extract(j, '$.event_id') AS BIGINT) AS event_id,
         CAST(json_extract(j, '$.user_id') AS BIGINT) AS user_id,
         lower(trim(json_extract_string(j, '$.event_type'))) AS event_type,
         ts_v AS ts,
         CASE WHEN json_type(j, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value
  FROM fields
  WHERE j IS NOT NULL AND coalesce(eid_ok AND uid_ok AND et_ok, false) AND ts_v IS NOT NULL
),
chosen AS (
  SELECT *, count(*) OVER (PARTITION BY side, event_id) AS copies
  FROM decoded
  QUALIFY row_number() OVER (
    PARTITION BY side, event_id
    ORDER BY t_ts, t_topic, t_part, t_off, l_recv DESC, l_batch DESC, l_file DESC, l_line DESC) = 1
)
SELECT event_id, side AS found_in, user_id, event_type, ts, value, copies
FROM chosen c
WHERE NOT EXISTS (SELECT 1 FROM chosen o WHERE o.event_id = c.event_id AND o.side <> c.side)
