-- Per event date: curated events, bad ones, and whether at most 2.5 % are bad, with an empty published table at first.
WITH objects AS (
  SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
                      THEN CAST(body AS JSON) END AS j
  FROM ingest_lines
  WHERE batch_id IN (SELECT batch_id FROM ingest_batches WHERE committed_at IS NOT NULL)
),
decoded AS (
  SELECT *,
         CASE WHEN json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(json_extract_string(j, '$.ts') AS TIMESTAMPTZ) END AS ts
  FROM objects
  WHERE json_type(j, '$.event_id') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT')
    AND json_type(j, '$.event_type') = 'VARCHAR'
),
curated AS (
  SELECT CAST(ts AS DATE) AS event_date, lower(trim(json_extract_string(j, '$.event_type'))) AS event_type,
         CASE WHEN json_type(j, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value
  FROM decoded
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(json_extract(j, '$.event_id') AS BIGINT)
                             ORDER BY received_at DESC, batch_id DESC, file_name DESC, line_no DESC) = 1
),
checked AS (
  SELECT event_date, count(*) AS events,
         count(*) FILTER (WHERE NOT coalesce(event_type IN ('view', 'submit', 'review', 'reward', 'error', 'signup')
                                             AND value BETWEEN 0 AND 1000, false)) AS bad_events
  FROM curated
  GROUP BY event_date
)
SELECT event_date, events, bad_events, bad_events / events <= 0.025 AS passed,
       CASE WHEN bad_events / events <= 0.025 THEN events ELSE 0 END AS published_rows
FROM checked
