-- Curated events per event date and client family, with counts of values outside [0, 1000].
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
  SELECT batch_id, file_name, line_no, received_at, client,
         CASE WHEN ok THEN CAST(json_extract(j, '$.event_id') AS BIGINT) END AS event_id,
         CASE WHEN ok THEN ts_v END AS ts,
         CASE WHEN ok AND json_type(j, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value,
         ok
  FROM (SELECT *, j IS NOT NULL AND coalesce(eid_ok AND uid_ok AND et_ok, false) AND ts_v IS NOT NULL AS ok
        FROM fields)
),
committed AS (SELECT * FROM decoded WHERE batch_id IN (SELECT batch_id FROM ingest_batches WHERE committed_at IS NOT NULL)),
curated AS (
  SELECT * FROM committed WHERE ok
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, batch_id DESC, file_name DESC, line_no DESC) = 1
)
SELECT * FROM (
  SELECT CAST(ts AS DATE) AS event_date,
         CASE WHEN strpos(client, '/') > 0 THEN substr(client, 1, strpos(client, '/') - 1) ELSE client END AS client_family,
         count(*) AS n_events,
         count(value) AS n_valued,
         count(*) FILTER (WHERE value < 0) AS n_below,
         count(*) FILTER (WHERE value > 1000) AS n_above,
         min(value) AS min_value,
         max(value) AS max_value
  FROM curated
  GROUP BY ALL
) WHERE n_below + n_above > 0
