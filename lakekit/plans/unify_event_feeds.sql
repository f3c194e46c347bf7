-- Each event once, from the feed that received it later (landing if equal).
WITH texts AS (
  SELECT 'topic' AS feed, "timestamp" AS received_at, topic AS a, '' AS b, "partition" AS c, "offset" AS d, decode(value) AS txt
  FROM topic_records
  UNION ALL
  SELECT 'landing', received_at, batch_id, file_name, line_no, 0, body
  FROM ingest_lines
  WHERE batch_id IN (SELECT batch_id FROM ingest_batches WHERE committed_at IS NOT NULL)
),
objects AS (
  SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false)
                      THEN CAST(txt AS JSON) END AS j
  FROM texts
),
decoded AS (
  SELECT feed, received_at, a, b, c, d, j,
         CASE WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(json_extract_string(j, '$.ts') AS TIMESTAMPTZ) END AS ts
  FROM objects
  WHERE json_type(j, '$.event_id') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT')
    AND json_type(j, '$.event_type') = 'VARCHAR'
),
events AS (
  SELECT CAST(json_extract(j, '$.event_id') AS BIGINT) AS event_id, * FROM decoded WHERE ts IS NOT NULL
),
newest AS (
  SELECT * FROM events
  QUALIFY row_number() OVER (PARTITION BY feed, event_id ORDER BY received_at DESC, a DESC, b DESC, c DESC, d DESC) = 1
),
chosen AS (
  SELECT *, count(*) OVER (PARTITION BY event_id) = 2 AS in_both
  FROM newest
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, feed) = 1
)
SELECT event_id,
       CAST(json_extract(j, '$.user_id') AS BIGINT) AS user_id,
       lower(trim(json_extract_string(j, '$.event_type'))) AS event_type,
       ts, CAST(ts AS DATE) AS event_date,
       CASE WHEN json_type(j, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value,
       CASE WHEN json_type(j, '$.props.task_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.props.task_id') AS BIGINT) END AS task_id,
       CASE WHEN json_type(j, '$.props.lang') = 'VARCHAR' THEN json_extract_string(j, '$.props.lang') END AS lang,
       CASE WHEN json_type(j, '$.props.note') = 'VARCHAR' THEN json_extract_string(j, '$.props.note') END AS note,
       received_at, feed, in_both
FROM chosen
