-- Manifest against landed lines per batch.
WITH manifest AS (
  SELECT batch_id, count(*) AS manifest_rows, bool_or(committed_at IS NOT NULL) AS committed,
         count(DISTINCT (created_at, committed_at, file_count, line_count)) AS variants
  FROM ingest_batches GROUP BY batch_id
),
declared AS (
  SELECT batch_id, line_count AS declared_lines FROM ingest_batches
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY committed_at IS NOT NULL DESC, created_at DESC, line_count DESC) = 1
),
landed AS (SELECT batch_id, count(*) AS actual_lines, count(DISTINCT file_name) AS actual_files FROM ingest_lines GROUP BY batch_id),
ids AS (SELECT batch_id FROM manifest UNION SELECT batch_id FROM landed)
SELECT i.batch_id, coalesce(m.manifest_rows, 0) AS manifest_rows, coalesce(m.committed, false) AS committed,
       d.declared_lines, coalesce(l.actual_lines, 0) AS actual_lines, coalesce(l.actual_files, 0) AS actual_files,
       CASE WHEN m.batch_id IS NULL THEN 'unregistered'
            WHEN NOT m.committed THEN 'open'
            WHEN m.variants > 1 THEN 'reused_id'
            WHEN d.declared_lines IS DISTINCT FROM coalesce(l.actual_lines, 0) THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM ids i LEFT JOIN manifest m USING (batch_id) LEFT JOIN declared d USING (batch_id) LEFT JOIN landed l USING (batch_id)
